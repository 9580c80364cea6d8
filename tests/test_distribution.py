"""Test the skew-handling and distributed ordering operators against brute-force reference results."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickfold.operators.components import connected_components
from clickfold.operators.joins import lookup, bloom_prefilter
from clickfold.operators.ordering import with_running_totals, top_k_per_group
from clickfold.reports import audits
from clickfold.runtime import create_local_dataframe
from tests.sites import NOW, click, make_df, collect_row_counts


def table(spark, schema: str, rows):
    struct_type = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_distributes_hot_key_and_preserves_rows(
    spark, as_if_huge, hot_key
):
    skewed_df = spark.range(3000, numPartitions=24).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr(
        "int(id) AS key", "concat('name ', id) AS name"
    )
    joined_df = lookup(skewed_df, lookup_df, ["key"])

    assert collect_row_counts(joined_df, "id", "name") == collect_row_counts(
        skewed_df.join(lookup_df, "key", "left"), "id", "name"
    )
    hot_rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.id % 2 == 0
    )
    assert max(hot_rows_per_partition.values()) < 1500 / 2


def test_lookup_joins_all_rows_when_hot_keys_exceed_limit(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr("clickfold.operators.joins.MAX_HOT_KEYS", 2)
    skewed_df = spark.range(600).selectExpr("id % 6 AS key")
    lookup_df = spark.range(6).selectExpr("id AS key", "-id AS name")
    assert collect_row_counts(lookup(skewed_df, lookup_df, ["key"])) == {
        (key, -key): 100 for key in range(6)
    }


@pytest.mark.parametrize(
    ("words", "most_extra"), [(1, 1.0), (53, 0.25), (211, 0.04), (1 << 20, 0.0001)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_extra
):
    monkeypatch.setattr("clickfold.operators.joins.FILTER_WORDS", words)
    matching_ids = set(range(-500, 500))
    filtered_ids = [
        row.id
        for row in bloom_prefilter(
            spark.range(-500, 30_500), spark.range(-500, 500), ["id"]
        ).collect()
    ]
    assert matching_ids <= set(filtered_ids) and len(filtered_ids) == len(
        set(filtered_ids)
    )
    assert len(filtered_ids) - len(matching_ids) <= most_extra * 30_000


def test_running_totals_span_partitions_and_reset_per_group(spark, as_if_huge):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaab"), i, rng.choice([1, 1, 1, 2, 2**40])) for i in range(900)
    ]
    ranked_df = with_running_totals(
        table(spark, "g string, n int, v long", rows),
        [F.desc("v"), "n"],
        F.col("v"),
        ["g"],
    )

    expected = []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, index + 1, running_totals[index], running_totals[-1])
            for index, row in enumerate(group_rows)
        ]
    assert collect_row_counts(ranked_df) == Counter(expected)


@pytest.mark.parametrize("k", [3, 1000, 1001])
def test_top_k_per_group_around_window_group_limit_threshold(spark, k):
    df = spark.range(9000, numPartitions=4).selectExpr(
        "if(id < 2, 'rare', 'hot') AS kind", "id"
    )
    expected = [
        ("rare", 1, 1),
        ("rare", 0, 2),
        *(("hot", 8999 - n, n + 1) for n in range(k)),
    ]
    assert collect_row_counts(
        top_k_per_group(df, ["kind"], [F.desc("id")], k)
    ) == Counter(expected)


def reference_components(edges) -> set[frozenset]:
    components: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return {frozenset(component) for component in components}


def compute_spark_components(spark, edges) -> set[frozenset]:
    labels_df = connected_components(table(spark, "node long, neighbour long", edges))
    return {
        frozenset(row[1])
        for row in labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(170)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *chain_edges[:5],
        (-5, 2**62),
        (9999, 9999),
    ]
    assert compute_spark_components(spark, edges) == reference_components(edges)


def test_connected_components_without_broadcast_joins(spark, as_if_huge):
    edges = [*((0, leaf) for leaf in range(1, 40)), (50, 51), (52, 51)]
    assert compute_spark_components(spark, edges) == reference_components(edges)


@pytest.mark.parametrize("min_missing", [1, 3, 10_000])
def test_click_id_gaps_are_detected_across_block_boundaries_at_every_level(
    spark, min_missing
):
    boundaries = [min_missing * audits.RANGES_PER_WINDOW**level for level in (0, 1, 2)]
    ids = sorted(
        {
            1,
            2**63 - 1,
            *(
                boundary + offset
                for boundary in boundaries
                for offset in (0, 1, 4, 8, min_missing + 9)
            ),
        }
    )
    expected = [
        (a + 1, b - 1, b - a - 1)
        for a, b in zip(ids, ids[1:])
        if b - a - 1 >= min_missing
    ]
    clicks_df = table(spark, "click_id long", [(click_id,) for click_id in ids * 2])
    assert collect_row_counts(audits.click_id_gaps(clicks_df, min_missing)) == Counter(
        expected
    )


@pytest.mark.parametrize("base", [0, 2**62])
def test_clicks_are_assigned_to_correct_run_when_runs_share_a_bin(
    spark, monkeypatch, base
):
    monkeypatch.setattr(audits, "RUN_BINS", 4)
    rng = random.Random(3)
    log_rows = [(run_id, base + rng.randint(1, 9000), NOW, 0) for run_id in range(60)]
    ids = {
        *(base + rng.randint(1, 9999) for _ in range(300)),
        *(row[1] + offset for row in log_rows for offset in (0, 1)),
    }
    assigned_run_ids = (
        min(
            ((last_id, run_id) for run_id, last_id, *_ in log_rows if last_id >= i),
            default=(0, None),
        )[1]
        for i in ids
    )
    expected = Counter(run_id for run_id in assigned_run_ids if run_id is not None)

    queue_df = make_df(spark, "click_queue", [click(click_id) for click_id in ids])
    result_df = audits.clicks_per_run(
        make_df(spark, "click_archive", []),
        queue_df,
        make_df(spark, "run_log", log_rows),
    )
    assert collect_row_counts(result_df, "run_id", "clicks") == Counter(
        (run_id, expected[run_id]) for run_id, *_ in log_rows
    )
