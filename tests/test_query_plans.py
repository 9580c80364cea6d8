"""Tests for physical plan properties that affect scalability."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from clickfold.models import bots
from clickfold.operators import dictionaries, joins
from clickfold.plans.compaction import compact
from clickfold.plans.fold import CompactionRun, has_unique_keys
from clickfold.queries import dimensions, estimates, jobs, periods, reports
from clickfold.queries.inputs import read_valid_history, working_store
from clickfold.reports import raw
from clickfold.reports.counters import summarize_counters, look_up_counters
from clickfold.runtime import stage_to_parquet
from clickfold.schemas import COUNTER_KEYS, STORE_TABLES
from clickfold.settings import SCHEDULED_POLICY
from clickfold.sources.store import open_tables
from tests.sites import (
    NOW,
    click,
    make_df,
    make_store,
    reopen_store,
    collect_row_counts,
)


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_rollup_uses_one_column_pruned_scan_and_one_shuffle(spark, awkward_site):
    plan = get_physical_plan(periods.time_rollup(spark, awkward_site))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 1, 2)
    assert (
        "ReadSchema: struct<url_id:bigint,owner_id:bigint,clicked_at:timestamp_ntz>"
        in plan
    )


def test_checkpoint_and_retention_filters_are_pushed_down(spark, awkward_site):
    deltas_df = periods.pending_time_deltas(spark, awkward_site)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(click_id,", get_physical_plan(deltas_df)
    )
    assert "GreaterThanOrEqual(bucket,2022-02-15)" in get_physical_plan(
        periods.expire_monthly(spark, awkward_site)
    )


def test_dimensions_are_hash_aggregated_before_normalization(spark, awkward_site):
    index_df = dictionaries.build_dictionary_index(
        open_tables(spark, awkward_site).dictionary(["os"])
    )
    counts_df = dictionaries.count_spellings_by_link(
        read_valid_history(spark, awkward_site)
    )
    plan = get_physical_plan(
        dictionaries.dimension_deltas(counts_df, index_df, {"os": 4})
    )
    pre_shuffle_plan = re.split(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)[0]
    assert "click_history" in pre_shuffle_plan and "partial_count" in pre_shuffle_plan
    assert "translate" not in pre_shuffle_plan
    assert "SortAggregate" not in plan


def test_large_referrer_dictionary_does_not_prevent_broadcasting_other_dictionaries(
    spark, awkward_site, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    counts_df = stage_to_parquet(
        dictionaries.count_spellings_by_link(read_valid_history(spark, awkward_site))
    )
    dictionary_df = open_tables(spark, awkward_site).dictionary()
    index_df = dictionaries.build_dictionary_index(dictionary_df)
    sizes = dictionaries.dimension_sizes(dictionary_df)
    split_join_df = dictionaries.dimension_deltas(
        counts_df, index_df, {**sizes, "referrer": 21}
    )
    for pushed_filter in (
        "In(dimension, [browser,country,os])",
        "EqualTo(dimension,referrer)",
    ):
        assert pushed_filter in get_physical_plan(split_join_df)
    assert collect_row_counts(split_join_df) == collect_row_counts(
        dictionaries.dimension_deltas(counts_df, index_df, sizes)
    )


def capture_executed_plans(spark, action) -> str:
    """Run ``action`` and return the final physical plans of all queries it executes."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(index) for index in range(executions.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    original_max_length = spark.conf.get("spark.sql.maxMetadataStringLength")
    # The default limit truncates long paths before the table name.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        action()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", original_max_length)
    return "\n".join(
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() not in previous_ids
    )


def count_table_scans(plans: str, table: str) -> int:
    return len(re.findall(rf"^Location: .*{table}", plans, re.MULTILINE))


def count_job_scans(spark, table: str, job) -> int:
    """Count the file scans of ``table`` in the final plans of all queries that ``job`` executes."""
    return count_table_scans(
        capture_executed_plans(
            spark, lambda: job().write.format("noop").mode("append").save()
        ),
        table,
    )


@pytest.mark.parametrize(
    ("query", "most_scans"),
    [
        (jobs.backfill, 3),
        (jobs.backfill_then_compact, 5),
        (dimensions.clicks_by_dimension, 1),
        (dimensions.clicks_by_referrer, 1),
        (reports.dimension_crosstab, 1),
        (estimates.score_bot_traffic, 1),
    ],
)
def test_history_scan_count_is_within_limit(spark, awkward_site, query, most_scans):
    assert (
        0
        < count_job_scans(spark, "click_history", lambda: query(spark, awkward_site))
        <= most_scans
    )


def test_backfill_filters_out_old_daily_buckets_before_aggregation(spark, awkward_site):
    plans = capture_executed_plans(spark, lambda: jobs.backfill(spark, awkward_site))
    pre_aggregation_plan = re.search(
        r"^\(\d+\) Generate.*?^\(\d+\) HashAggregate", plans, re.MULTILINE | re.DOTALL
    )[0]
    assert ">= 2024-02-14" in pre_aggregation_plan


def test_incremental_run_scans_each_dictionary_once_and_skips_quarantine_and_safety_copy(
    spark, tmp_path
):
    store = make_store(
        spark,
        tmp_path,
        click_queue=[click(1), click(2, referrer="new"), click(3, None)],
    )
    compact(spark, store.root, NOW, up_to=1)
    plans = capture_executed_plans(spark, lambda: compact(spark, store.root, NOW))
    expected = {"dict_os": 1, "dict_referrer": 1, "quarantine": 0, "safety_copy": 0}
    assert {
        table: count_table_scans(plans, f"/{table}/") for table in expected
    } == expected
    assert sorted(collect_row_counts(reopen_store(store).read("dict_referrer"))) == [
        (1, ""),
        (2, "new"),
    ]


def test_raw_clicks_are_copied_without_sorting(spark, tmp_path):
    store = make_store(spark, tmp_path, click_queue=[click(2), click(1)])
    plans = capture_executed_plans(
        spark,
        lambda: CompactionRun(store, NOW, SCHEDULED_POLICY).keep_copies(
            store.read("click_queue")
        ),
    )
    assert (count_plan_nodes(plans, "WriteFiles"), count_plan_nodes(plans, "Sort")) == (
        2,
        0,
    )


def test_assigned_ids_are_not_recomputed_downstream(spark, awkward_site):
    values_df = dictionaries.spellings(read_valid_history(spark, awkward_site))
    assigned = dictionaries.assign_ids(
        values_df, open_tables(spark, awkward_site).dictionary()
    )
    assert assigned.grown and "Window" not in get_physical_plan(
        assigned.ids
    ) + get_physical_plan(assigned.new_entries)


def test_merged_counters_are_summarized_in_one_shuffle_until_next_append(
    spark, awkward_site
):
    store = working_store(spark, awkward_site, STORE_TABLES)
    compact(spark, store.root, NOW)
    merged_store = reopen_store(store)
    assert has_unique_keys(merged_store) and not has_unique_keys(store)
    summary_df = summarize_counters(
        *map(merged_store.read, COUNTER_KEYS), unique_keys=True
    )
    assert count_plan_nodes(get_physical_plan(summary_df), "Exchange") == 1
    assert collect_row_counts(summary_df) == collect_row_counts(
        summarize_counters(*map(merged_store.read, COUNTER_KEYS))
    )
    merged_store.append("time_counts", merged_store.read("time_counts"))
    assert not has_unique_keys(merged_store)


def test_link_filter_prunes_to_one_bucket_and_owner_filter_is_pushed_down(
    spark, awkward_site
):
    store = working_store(spark, awkward_site, STORE_TABLES)
    compact(spark, store.root, NOW)
    single_link_df = reports.link_stats_page(spark, store.root, url_id=5)
    all_links_df = reports.link_stats_page(spark, store.root)
    assert collect_row_counts(single_link_df) == collect_row_counts(
        all_links_df.filter("url_id = 5")
    )
    buckets = [
        set(re.findall(r"link_bucket=\d+", " ".join(df.inputFiles())))
        for df in (single_link_df, all_links_df)
    ]
    assert len(buckets[0]) == 1 < len(buckets[1])

    assert (
        get_physical_plan(look_up_counters(reopen_store(store), owner_id=12)).count(
            "EqualTo(owner_id,12)"
        )
        == 2
    )
    assert look_up_counters(reopen_store(store), url_id=-1).isEmpty()
    for path in reopen_store(store).read("time_counts").inputFiles():
        sort_keys = list(
            zip(
                *pq.read_table(path, columns=["grain", "owner_id"], partitioning=None)
                .to_pydict()
                .values()
            )
        )
        assert sort_keys == sorted(sort_keys)


def test_non_broadcast_joins_are_prefiltered_to_probable_matches(spark, as_if_huge):
    df = spark.range(20_000)
    excluded_df = spark.range(0, 20_000, 100)
    with patch.object(joins, "salted_lookup", wraps=joins.salted_lookup) as join_spy:
        assert joins.anti_lookup(df, excluded_df, ["id"], 200).count() == 19_800
        clicks = [
            click(n, visitor="flooder" if n < 20 else f"v{n}") for n in range(2000)
        ]
        assert collect_row_counts(
            bots.score_bot_traffic(make_df(spark, "click_history", clicks)),
            "suspect_clicks",
        ) == {(20,): 2}
    assert join_spy.call_count == 4 and all(
        call.args[0].count() <= 210 for call in join_spy.call_args_list
    )


@pytest.mark.parametrize(("length", "salted"), [(10, False), (5000, True)])
def test_table_with_few_rows_is_not_broadcast_when_strings_are_long(
    spark, monkeypatch, length, salted
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
    names_df = spark.range(5).selectExpr(
        "id", f"if(id > 0, repeat('x', {length}), NULL) AS name"
    )
    joined_df = joins.lookup(spark.range(5), names_df, ["id"])
    assert ("_salt" in get_physical_plan(joined_df)) == salted
    assert collect_row_counts(joined_df) == collect_row_counts(names_df)


def test_crosstab_never_partitions_by_link_alone(spark, awkward_site):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_physical_plan(reports.dimension_crosstab(spark, awkward_site)),
    )
    assert shuffle_keys and all("browser_key" in keys for keys in shuffle_keys)


def test_encoding_uses_broadcast_joins_for_small_dictionaries(spark, awkward_site):
    plan = get_physical_plan(dimensions.encode_clicks(spark, awkward_site))
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "SortMergeJoin"),
    ) == (4, 0)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_site):
    sample_df = raw.sample_raw_clicks(read_valid_history(spark, awkward_site))
    top_n_dfs = [
        report(spark, awkward_site)
        for report in (reports.top_links_by_period, reports.link_top_referrers)
    ]
    for df in (sample_df, *top_n_dfs):
        assert re.search(r"row_number\(\), \d+, Partial", get_physical_plan(df))


@pytest.mark.parametrize(
    "report",
    [
        reports.link_daily_chart,
        reports.link_timeline,
        reports.live_link_totals,
        reports.audit_dimension_totals,
    ],
)
def test_report_uses_one_shuffle_and_no_join(spark, awkward_site, report):
    plan = get_physical_plan(report(spark, awkward_site))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "report",
    [
        reports.site_daily_series,
        reports.clicks_per_run,
        reports.owner_country_shares,
        reports.net_clicks,
    ],
)
def test_report_has_no_nested_loop_join_or_python_udf(spark, awkward_site, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(report(spark, awkward_site))
    )
