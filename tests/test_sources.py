"""Tests for the store, file layouts and loaders."""

import os
import shutil
from datetime import datetime
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickfold.operators.batches import EMPTY_ID_RANGE, IdRange, covering_range
from clickfold.plans.compaction import PURGE_DUE_KEY, finish_purge
from clickfold.plans.ingest import enqueue, load_dump, load_parquet, migrate_raw_clicks
from clickfold.sources import layout
from clickfold.sources.dumps import parse_dump, write_dump
from clickfold.sources.store import Store, StoreError, open_tables, partition_of
from clickfold.sources.tables import Tables
from tests import sites
from tests.sites import (
    click,
    make_df,
    read_click_ids,
    make_store,
    reopen_store,
    collect_row_counts,
    write_parquet_file,
)


def test_changes_are_invisible_until_published_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    store = make_store(spark, tmp_path, click_queue=[click(1)])
    reader = reopen_store(store)
    store.replace("click_queue", make_df(spark, "click_queue", [click(2)]))
    assert read_click_ids(store, "click_queue") == [1]
    store.publish()
    assert read_click_ids(store, "click_queue") == [2]
    assert reader.read("click_queue").first().click_id == 1
    with pytest.raises(StoreError, match="another job"):
        reader.publish()


def purge(store: Store, last_id: int) -> None:
    store.marks[PURGE_DUE_KEY] = last_id
    finish_purge(store)


def test_unsorted_adopted_queue_is_fully_rewritten_only_on_first_purge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_BLOCK_IDS", 20)
    folder = tmp_path / "a b%20é+c"
    files = [
        write_parquet_file(
            folder / f"{n}.parquet", "click_queue", map(click, range(n, 100, 3))
        )
        for n in range(3)
    ]
    store = Store(spark, str(tmp_path / "st ore%"))
    store.adopt(Tables(spark, {"click_queue": [str(folder)]}), ["click_queue"])
    purge(store, 19)
    block_paths = set(store.paths["click_queue"])
    assert (
        read_click_ids(store, "click_queue") == list(range(20, 100))
        and len(block_paths) == 4
    )
    purge(store, 44)
    assert (
        read_click_ids(store, "click_queue") == list(range(45, 100))
        and len(block_paths & set(store.paths["click_queue"])) == 2
    )
    assert all(Path(file).exists() for file in files)


def test_partition_count_is_bounded_for_sparse_ids(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    ids = [*range(1, 2**63, 2**56), 2**63 - 1]
    enqueue(store, make_df(spark, "click_queue", map(click, ids)))
    store.publish()
    assert (
        read_click_ids(store, "click_queue") == ids
        and len(store.paths["click_queue"]) == layout.ID_BLOCKS
    )


def test_latest_version_is_found_across_folders_and_empty_append_leaves_no_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickfold.sources.store.VERSIONS_PER_FOLDER", 2)
    store = Store(spark, str(tmp_path))
    for version in range(1, 6):
        store.publish()
        assert reopen_store(store).version == version
    (tmp_path / "versions" / "000000003").mkdir()
    assert reopen_store(store).version == 5
    store.append("quarantine", make_df(spark, "quarantine", []))
    assert store.paths["quarantine"] == list((tmp_path / "quarantine").iterdir()) == []


@pytest.mark.parametrize(
    ("ids_and_weeks", "ranges"),
    [
        ([], {}),
        ([(None, None)], {0: EMPTY_ID_RANGE}),
        ([(7, 1), (7, 1), (None, 1), (-2, 1)], {1: IdRange(-2, 7)}),
        (
            [(7, 1), (9, 2), (3, 2), (None, None)],
            {0: EMPTY_ID_RANGE, 1: IdRange(7, 7), 2: IdRange(3, 9)},
        ),
    ],
)
def test_write_records_id_range_of_each_raw_click_folder(
    spark, tmp_path, ids_and_weeks, ranges
):
    store = Store(spark, str(tmp_path))
    archive_df = make_df(
        spark,
        "click_archive",
        [click(n, archive_week=week) for n, week in ids_and_weeks],
    )
    archive_folders, copy_folders = (
        store.swap(table, [], archive_df) for table in ("click_archive", "safety_copy")
    )
    assert {
        partition_of(folder): store.id_ranges[folder] for folder in archive_folders
    } == ranges
    assert [store.id_ranges[folder] for folder in copy_folders] == (
        [covering_range(ranges.values())] if ranges else []
    )


def test_store_can_be_copied_to_new_location(spark, tmp_path):
    store = Store(spark, str(tmp_path / "here"))
    enqueue(store, make_df(spark, "click_queue", [click(1)]))
    store.publish()
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "here", tmp_path / "there"))
    )
    assert all("/there/" in path for path in copied_store.paths["click_queue"])
    assert read_click_ids(copied_store, "click_queue") == [1]


def test_adopting_archive_preserves_week_partitions(spark, tmp_path):
    archive_df = make_df(
        spark,
        "click_archive",
        [{**click(week), "archive_week": week, "slot": "odd"} for week in (1, 3)],
    )
    layout.write_table(
        archive_df, str(tmp_path / "click_archive.parquet"), ["archive_week"]
    )
    store = Store(spark, str(tmp_path / "store"))
    store.adopt(open_tables(spark, str(tmp_path)), ["click_archive"])
    assert collect_row_counts(store.read("click_archive")) == collect_row_counts(
        archive_df
    )
    assert collect_row_counts(
        spark.read.parquet(*store.folders("click_archive", [3]))
    ) == collect_row_counts(archive_df.filter("click_id = 3"))


def test_write_table_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        layout.write_table(spark.range(1), str(tmp_path))


def test_compact_table_merges_small_files_within_each_partition(spark, tmp_path):
    archive_df = make_df(
        spark, "click_archive", sites.generate_edge_case_tables()["click_archive"]
    )
    source = tmp_path / "source"
    target = tmp_path / "target"
    fragmented_df = layout.write_table(
        archive_df.repartition(8), str(source), ["archive_week"]
    )
    compacted_df = layout.compact_table(
        spark, str(source), str(target), archive_df.schema, "archive_week"
    )
    assert (
        collect_row_counts(compacted_df)
        == collect_row_counts(fragmented_df)
        == collect_row_counts(archive_df)
    )
    assert len(list(source.glob("*/*.parquet"))) == 24
    assert sorted(file.parent.name[-4:] for file in target.glob("*/*.parquet")) == [
        "2820",
        "2827",
        "2828",
    ]


def get_file_value_ranges(folder: Path, column: str) -> list[tuple]:
    values_per_file = (
        pq.read_table(file)[column].drop_null().to_pylist()
        for file in folder.glob("*.parquet")
    )
    return sorted((min(values), max(values)) for values in values_per_file if values)


def test_migration_range_partitions_by_link_and_splits_hot_key(
    spark, tmp_path, as_if_huge
):
    migrate_raw_clicks(
        make_df(
            spark, "click_history", sites.generate_edge_case_tables()["click_history"]
        ),
        str(tmp_path / "out"),
    )
    ranges = get_file_value_ranges(tmp_path / "out", "url_id")
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(ranges))
    assert sum(lo <= 1 <= hi for lo, hi in ranges) > 1


def test_clustered_counters_allow_data_skipping_by_grain_and_date(
    spark, tmp_path, as_if_huge
):
    counts_df = make_df(
        spark, "time_counts", sites.generate_edge_case_tables()["time_counts"]
    )
    layout.cluster_counter_table(counts_df, "time_counts", str(tmp_path / "out"))
    ranges = get_file_value_ranges(tmp_path / "out" / "grain=1", "bucket")
    assert len(ranges) > 1
    assert all(prev[1] <= curr[0] for prev, curr in pairwise(ranges))


def test_dump_round_trip_preserves_special_characters(spark, tmp_path):
    fragments = [
        "",
        "\\",
        "\\N",
        "\\134",
        "n",
        "t",
        "\n",
        "\r",
        "\t",
        '"',
        " ",
        "\x00",
        "\ufeff",
        "\u2028",
        "🦦",
    ]
    texts = [None, "long" * 5000, *map("".join, product(fragments, repeat=3))]
    clicked_at = datetime(2024, 3, 10, 2, 30, 0, 120)
    clicks_df = make_df(
        spark,
        "click_history",
        [click(n, clicked_at, os=text, visitor=text) for n, text in enumerate(texts)],
    )
    write_dump(clicks_df, str(tmp_path / "dump"))
    parsed_df = parse_dump(spark.read.text(str(tmp_path / "dump")))
    assert collect_row_counts(parsed_df) == collect_row_counts(
        clicks_df.withColumn("raw_line", F.lit(None))
    )


def make_dump_line(
    click_id="1", url_id="1", moment="2024-03-15 12:00:00", browser="Otter"
) -> bytes:
    return "\t".join(
        [click_id, url_id, "10", moment, browser, "\\N", "", "direct", "v"]
    ).encode("latin-1")


def test_load_dump_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    # Deliberately malformed lines.
    malformed_lines = [
        b"3\t1\tcut short",
        make_dump_line("x"),
        make_dump_line("\\N"),
        make_dump_line("4", moment="0000-00-00 00:00:00"),
    ]
    malformed_lines += [
        make_dump_line("5", browser="not UTF-8: \xe9"),
        make_dump_line("6") + b"\tsurplus",
    ]
    dump_dir = tmp_path / "dump"
    root = str(tmp_path / "store")
    dump_dir.mkdir()
    (dump_dir / "first.txt").write_bytes(
        b"\n".join(
            [make_dump_line(), *malformed_lines, make_dump_line("2", url_id="\\N")]
        )
    )

    for folder in (
        dump_dir,
        dump_dir,
        shutil.copytree(dump_dir, tmp_path / "same files elsewhere"),
    ):
        store = load_dump(spark, str(folder), root)
        assert list(
            collect_row_counts(
                store.read("click_queue"), "click_id", "os", "country"
            ).elements()
        ) == [(1, None, "")]
        assert collect_row_counts(store.read("quarantine"), "defect") == {
            ("unreadable",): len(malformed_lines),
            ("no_link",): 1,
        }
    assert ("3\t1\tcut short",) in collect_row_counts(
        store.read("quarantine"), "raw_line"
    )

    (dump_dir / "overlapping.txt").write_bytes(
        b"\r\n".join([make_dump_line(), make_dump_line("7"), make_dump_line("7")])
    )
    assert read_click_ids(load_dump(spark, str(dump_dir), root), "click_queue") == [
        1,
        7,
    ]


def test_load_parquet_ingests_new_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "store")
    write_parquet_file(
        landing_dir / "a.parquet", "click_queue", [click(2), click(3, None)]
    )
    load_parquet(spark, str(landing_dir), root)
    os.utime(
        write_parquet_file(
            landing_dir / "b.parquet", "click_queue", [click(1), click(4)]
        ),
        (1e9, 1e9),
    )
    assert read_click_ids(
        load_parquet(spark, str(landing_dir), root), "click_queue"
    ) == [1, 2, 3, 4]


def test_enqueue_quarantines_clicks_behind_checkpoint_or_without_id(spark, tmp_path):
    store = make_store(spark, tmp_path, run_log=[(1, 10, sites.NOW, 0)])
    for _ in range(2):
        enqueue(
            store,
            make_df(
                spark,
                "click_queue",
                [click(10), click(11), click(None), click(None, os="Other")],
            ),
        )
    assert collect_row_counts(store.read("click_queue"), "click_id") == {(11,): 1}
    assert collect_row_counts(store.read("quarantine"), "click_id", "defect") == {
        (10, "behind_checkpoint"): 1,
        (None, "no_id"): 2,
    }


def test_reading_missing_short_links_table_raises(spark, tmp_path):
    with pytest.raises(StoreError, match="no short_links"):
        make_store(spark, tmp_path, click_queue=[]).read("short_links")
