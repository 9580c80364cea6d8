"""Tests for the output and failure recovery of the backfill and compaction jobs."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickfold.operators import rollups
from clickfold.operators.batches import IdRange
from clickfold.plans import fold
from clickfold.plans.backfill import TotalsMismatchError, backfill
from clickfold.plans.compaction import catch_up, compact
from clickfold.plans.consolidation import merge_store
from clickfold.plans.fold import JobInterrupted, stop_before
from clickfold.plans.ingest import enqueue
from clickfold.schemas import COUNTER_KEYS, STORE_TABLES, TIME_KEY, SchemaError
from clickfold.settings import MANUAL_POLICY, SCHEDULED_POLICY
from clickfold.sources import layout
from clickfold.sources.files import parent_of
from clickfold.sources.store import Store, StoreError
from tests import sites
from tests.sites import (
    NOW,
    click,
    read_click_counts,
    make_df,
    read_click_ids,
    make_store,
    reopen_store,
    collect_row_counts,
    write_parquet_file,
)

SECOND_LINK = {
    "url_id": 2,
    "owner_id": 20,
    "browser": "Safari",
    "os": "iOS",
    "country": "Greece",
}
CLICKS = [
    click(99),
    click(
        101,
        "2024-03-15T09:00",
        browser="Chrome",
        os="Windows",
        country="Perú",
        referrer="https://a.example/x?q=1",
    ),
    click(
        102,
        "2024-03-15T10:00",
        browser="CHROME ",
        os="Windows",
        country="peru",
        referrer="https://a.example/y",
    ),
    click(
        103,
        "2024-02-01",
        owner_id=9,
        browser="Firefox",
        os=None,
        country="Greece",
        referrer="http://a.example/",
    ),
    click(104, "2024-02-14T00:00", browser=None, os="Linux", country="Greece"),
    click(
        105,
        "2024-02-13T23:59:59",
        browser="Firefox",
        os="Linux",
        country=None,
        referrer=None,
    ),
    click(106, "2022-02-20T08:00", **SECOND_LINK, referrer="b.example/p/q/r"),
    click(107, "2022-03-01T00:00", **SECOND_LINK, referrer="https://b.example?x=1"),
    click(108, None, browser="Never counted"),
    click(110, "2024-02-29T18:00", **SECOND_LINK, referrer="https://b.example:8080/z"),
]
ALL_IDS = [row["click_id"] for row in CLICKS]
INITIAL_COUNTS = [
    *(
        (1, "2024-03-15", 2),
        (1, "2024-02-01", 1),
        (1, "2024-01-13", 1),
        (1, "2024-01-12", 1),
    ),
    *(
        (2, "2024-03-01", 2),
        (2, "2024-02-01", 1),
        (2, "2024-01-01", 2),
        (3, "2024-01-01", 5),
    ),
]
EXPECTED_COUNTS = {
    (link, counter, item): clicks
    for (link, counter), items in {
        (1, "day"): {
            "2024-03-15": 4,
            "2024-02-14": 1,
            "2024-02-01": 2,
            "2024-01-13": 1,
        },
        (1, "month"): {"2024-03-01": 4, "2024-02-01": 4, "2024-01-01": 2},
        (1, "year"): {"2024-01-01": 10},
        (1, "browser"): {"CHROME": 2, "firefox": 2},
        (1, "os"): {"Linux": 2, "Windows": 2},
        (1, "country"): {"Greece": 2, "Perú": 2},
        (1, "referrer"): {"": 1, "http://a.example": 1, "https://a.example": 2},
        (2, "day"): {"2024-02-29": 1},
        (2, "month"): {"2024-02-01": 1, "2022-03-01": 1},
        (2, "year"): {"2024-01-01": 1, "2022-01-01": 2},
        (2, "browser"): {"Safari": 3},
        (2, "os"): {"iOS": 3},
        (2, "country"): {"Greece": 3},
        (2, "referrer"): {
            "b.example/p/q": 1,
            "https://b.example:8080": 1,
            "https://b.example?x=1": 1,
        },
    }.items()
    for item, clicks in items.items()
}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return make_store(
        spark,
        tmp_path,
        click_queue=CLICKS,
        time_counts=[
            (10, 1, grain, date.fromisoformat(day), clicks)
            for grain, day, clicks in INITIAL_COUNTS
        ],
        dict_browser=[(5, "firefox")],
        run_log=[(1, 100, datetime(2024, 2, 1), 0), (2, 90, datetime(2024, 3, 8), 2)],
        click_archive=[
            {**click(week - 2800), "archive_week": week, "slot": "odd"}
            for week in (2825, 2827)
        ],
    )


def read_run_log(store: Store) -> list[tuple]:
    return sorted(
        collect_row_counts(
            reopen_store(store).read("run_log"), "run_id", "last_click_id", "errors"
        )
    )


def test_scheduled_run_matches_hand_computed_results(spark, store):
    report = compact(spark, store.root, NOW)
    after = reopen_store(store)

    assert (report.counted, report.purged, report.drained) == (
        IdRange(101, 110),
        IdRange(99, 110),
        True,
    )
    assert read_click_counts(store) == EXPECTED_COUNTS
    assert set(collect_row_counts(after.read("time_counts"), "url_id", "owner_id")) == {
        (1, 10),
        (2, 20),
    }
    assert sorted(collect_row_counts(after.read("dict_browser"))) == [
        (5, "firefox"),
        (6, "CHROME"),
        (7, "Safari"),
    ]
    assert read_run_log(store) == [(2, 90, 2), (3, 110, 0)]
    assert read_click_ids(store, "click_queue") == []
    assert list(
        collect_row_counts(after.read("quarantine"), "click_id", "defect", "visitor")
    ) == [(108, "no_time", "v108")]
    assert collect_row_counts(after.read("click_archive"), "archive_week", "slot") == {
        (2827, "odd"): 1,
        (2828, "even"): 10,
    }
    assert collect_row_counts(after.read("safety_copy")) == collect_row_counts(
        store.read("click_queue")
    )


def test_manual_run_purges_up_to_checkpoint_without_archiving_or_expiring(spark, store):
    compact(spark, store.root, NOW, replace(MANUAL_POLICY, span=7))
    counts = read_click_counts(store)
    assert counts[1, "day", "2024-01-12"] == counts[2, "month", "2022-02-01"] == 1
    assert read_click_ids(store, "click_queue") == [108, 110]
    assert (
        read_click_ids(store, "click_archive"),
        read_click_ids(store, "safety_copy"),
    ) == ([25, 27], [])
    assert read_run_log(store) == [(1, 100, 0), (2, 90, 2), (3, 107, 0)]


def test_bounded_run_limits_purge_range_and_respects_archive_floor(spark, store):
    compact(
        spark, store.root, NOW, replace(SCHEDULED_POLICY, span=4, archive_floor=102)
    )
    assert read_run_log(store)[-1] == (3, 104, 0)
    assert read_click_ids(store, "click_queue") == [104, 105, 106, 107, 108, 110]
    assert (
        read_click_ids(store, "click_archive"),
        read_click_ids(store, "safety_copy"),
    ) == ([27, 102, 103], [102, 103])


def test_run_in_maintenance_mode_is_a_no_op(spark, store):
    assert compact(spark, store.root, NOW, paused=True) is None
    assert reopen_store(store).version == store.version


@pytest.mark.parametrize("step", ["time_counts", "dimension_counts"])
def test_interrupted_merge_publishes_only_failure_log_entry(spark, store, step):
    with pytest.raises(JobInterrupted):
        compact(spark, store.root, NOW, before_step=stop_before(step))
    assert {**reopen_store(store).paths, "run_log": None} == {
        **store.paths,
        "run_log": None,
    }
    assert read_run_log(store)[-1] == (3, 100, 1)

    compact(spark, store.root, NOW)
    assert read_click_counts(store) == EXPECTED_COUNTS
    assert (
        read_click_ids(store, "safety_copy"),
        read_click_ids(store, "quarantine"),
    ) == (ALL_IDS, [108])


def test_restart_resumes_interrupted_purge_without_counting_or_archiving_twice(
    spark, store
):
    with pytest.raises(JobInterrupted):
        compact(spark, store.root, NOW, before_step=stop_before("purge"))
    assert read_click_ids(store, "click_queue") == ALL_IDS
    after_merge = reopen_store(store)

    compact(spark, store.root, NOW)
    assert all(
        reopen_store(store).paths[table] == after_merge.paths[table]
        for table in COUNTER_KEYS
    )
    assert read_click_counts(store) == EXPECTED_COUNTS
    assert (
        read_click_ids(store, "click_queue"),
        read_click_ids(store, "click_archive"),
    ) == ([], [27, *ALL_IDS])
    assert read_run_log(store)[-3:] == [(3, 110, 0), (4, 110, 1), (5, 110, 0)]


def test_only_one_of_two_concurrent_runs_commits(spark, store):
    def run_concurrent_compaction(step: str) -> None:
        if step == "dimension_counts":
            compact(spark, store.root, NOW)

    with pytest.raises(StoreError, match="another job"):
        compact(spark, store.root, NOW, before_step=run_concurrent_compaction)
    assert read_click_counts(store) == EXPECTED_COUNTS
    assert read_click_ids(store, "safety_copy") == ALL_IDS


def test_run_with_empty_queue_still_applies_retention_and_rotates_archive(spark, store):
    compact(spark, store.root, NOW)
    compact(spark, store.root, NOW + timedelta(days=63))
    assert not [key for key in read_click_counts(store) if key[1] == "day"]
    assert read_click_ids(store, "click_archive") == []
    assert read_run_log(store) == [(4, 110, 0)]


def test_catch_up_advances_checkpoint_through_empty_id_ranges(spark, tmp_path):
    store = make_store(spark, tmp_path, click_queue=[click(5), click(35)])
    reports = catch_up(spark, store.root, NOW, replace(SCHEDULED_POLICY, span=10))
    assert [report.checkpoint for report in reports] == [10, 20, 30, 35]
    assert read_click_counts(store)[1, "year", "2024-01-01"] == 2
    assert (
        read_click_ids(store, "click_queue"),
        read_click_ids(store, "click_archive"),
    ) == ([], [5, 35])


CLICKS_STRATEGY = st.lists(
    st.builds(
        click,
        click_id=st.integers(1, 30),
        clicked_at=st.none()
        | st.sampled_from(sites.BOUNDARY_TIMESTAMPS)
        | st.just(NOW),
        url_id=st.integers(1, 2),
        browser=st.sampled_from(["Otter", "OTTER ", "Zebu", None]),
    ),
    min_size=8,
    unique_by=lambda row: row["click_id"],
)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(clicks=CLICKS_STRATEGY, span=st.integers(8, 30))
def test_clicks_are_counted_and_archived_exactly_once_for_any_span(
    spark, tmp_path_factory, clicks, span
):
    store = make_store(spark, tmp_path_factory.mktemp("span"), click_queue=clicks)
    reports = catch_up(spark, store.root, NOW, replace(SCHEDULED_POLICY, span=span))

    valid_clicks = [row for row in clicks if row["clicked_at"]]
    expected = Counter(
        (row["url_id"], "year", f"{row['clicked_at'].year}-01-01")
        for row in valid_clicks
    )
    expected.update(
        (row["url_id"], "browser", row["browser"].upper().strip())
        for row in valid_clicks
        if row["browser"]
    )
    counts = {
        (link, counter, item.upper()): n
        for (link, counter, item), n in read_click_counts(store).items()
    }
    assert {
        key: n for key, n in counts.items() if key[1] in ("year", "browser")
    } == expected
    assert all(report.purged.hi <= report.checkpoint for report in reports)
    assert read_click_ids(store, "click_archive") == sorted(
        row["click_id"] for row in clicks
    )


def test_append_and_rewrite_modes_produce_same_counters(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in sites.generate_edge_case_tables().items()
        if name in STORE_TABLES
    }
    rewrite_store, append_store = (
        make_store(spark, tmp_path / name, **tables)
        for name in ("rewritten", "appended")
    )
    for _ in range(3):
        compact(spark, rewrite_store.root, NOW, replace(SCHEDULED_POLICY, span=90_000))
        compact(
            spark,
            append_store.root,
            NOW,
            replace(SCHEDULED_POLICY, span=90_000, append_increments=True),
        )

    for table, key in COUNTER_KEYS.items():
        assert len(set(map(parent_of, reopen_store(append_store).paths[table]))) == 3
        totals_df = rollups.sum_counts(reopen_store(append_store).read(table), key)
        assert collect_row_counts(totals_df) == collect_row_counts(
            reopen_store(rewrite_store).read(table), *totals_df.columns
        )

    compact(
        spark,
        append_store.root,
        NOW + timedelta(days=1),
        replace(SCHEDULED_POLICY, append_increments=True),
    )
    assert set(
        collect_row_counts(
            reopen_store(append_store).read("time_counts"), *TIME_KEY
        ).values()
    ) == {1}


@pytest.mark.parametrize("append_increments", [False, True])
def test_run_after_external_write_merges_duplicate_keys_and_drops_expired_rows(
    spark, tmp_path, append_increments
):
    target_store = make_store(
        spark, tmp_path / "ours", click_queue=[click(1), click(2)]
    )
    imported_counts = [(10, 1, 3, date(2024, 1, 1), 5), (20, 2, 2, date(2020, 1, 1), 7)]
    policy = replace(SCHEDULED_POLICY, span=1, append_increments=append_increments)
    compact(spark, target_store.root, NOW, policy)
    merge_store(
        reopen_store(target_store),
        make_store(spark, tmp_path / "theirs", time_counts=imported_counts),
    )
    compact(spark, target_store.root, NOW, policy)

    expected = [
        (10, 1, 1, NOW.date(), 2),
        (10, 1, 2, date(2024, 3, 1), 2),
        (10, 1, 3, date(2024, 1, 1), 7),
    ]
    assert collect_row_counts(
        reopen_store(target_store).read("time_counts")
    ) == Counter(expected)
    assert collect_row_counts(
        reopen_store(target_store).read("dimension_counts"),
        "url_id",
        "value_id",
        "clicks",
    ) == {(1, 1, 2): 4}


def test_run_rewrites_only_affected_buckets(spark, tmp_path):
    store = make_store(
        spark, tmp_path, click_queue=[click(n, url_id=n % 40) for n in range(1, 42)]
    )
    compact(spark, store.root, NOW, up_to=40)
    before = reopen_store(store)
    compact(spark, store.root, NOW)
    for table in COUNTER_KEYS:
        assert (
            len(set(before.paths[table]) - set(reopen_store(store).paths[table]))
            == 1
            < len(before.paths[table])
        )
    assert collect_row_counts(reopen_store(store).read("time_counts"), "clicks") == {
        (1,): 3 * 39,
        (2,): 3,
    }


def test_bounded_run_prunes_queue_partitions_outside_its_span(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_BLOCK_IDS", 10)
    store = Store(spark, str(tmp_path))
    enqueue(store, make_df(spark, "click_queue", [click(n) for n in range(1, 201)]))
    store.publish()
    out_of_range_files = [
        file
        for file in tmp_path.glob("click_queue/*/*/*.parquet")
        if int(file.parent.name.split("=")[1]) >= 2
    ]
    assert len(out_of_range_files) >= 18
    # Corrupt these files so that the test fails if any of them is read.
    for file in out_of_range_files:
        file.write_bytes(b"not Parquet")

    report = compact(spark, store.root, NOW, replace(SCHEDULED_POLICY, span=15))
    assert (report.queued, report.counted, report.purged) == (
        IdRange(1, 200),
        IdRange(1, 15),
        IdRange(1, 15),
    )
    assert read_click_counts(store)[1, "year", "2024-01-01"] == 15
    assert reopen_store(store).queued_ids() == IdRange(16, 200)
    assert ".parquet" not in store.files.read_text(
        store.version_file(reopen_store(store).version)
    )


def test_later_runs_on_same_day_only_append_new_dictionary_entries(
    spark, store, as_if_huge
):
    for _ in range(2):
        compact(spark, store.root, NOW, replace(SCHEDULED_POLICY, span=5))
    assert len(reopen_store(store).paths["dict_referrer"]) == 2
    assert read_click_counts(store) == EXPECTED_COUNTS


def test_new_dictionary_ids_start_after_ids_added_by_another_writer(spark, tmp_path):
    store = make_store(
        spark,
        tmp_path,
        click_queue=[click(1), click(2, os="New", browser="New", country=None)],
    )
    compact(spark, store.root, NOW, up_to=1)
    writer = reopen_store(store)
    writer.append("dict_os", make_df(spark, "dict_os", [(7, "Haiku"), (9, None)]))
    writer.publish()
    compact(spark, store.root, NOW)
    new_entries_df = reopen_store(store).dictionary().filter("value = 'New'")
    assert sorted(collect_row_counts(new_entries_df, "dimension", "value_id")) == [
        ("browser", 2),
        ("os", 10),
    ]


def test_new_columns_propagate_to_archive_safety_copy_and_quarantine(spark, store):
    enqueue(
        store,
        make_df(spark, "click_queue", [click(111), click(112, None)]).withColumn(
            "campaign", F.lit(7)
        ),
    )
    store.publish()
    compact(spark, store.root, NOW)
    for table, expected_ids in {
        "click_archive": [111, 112],
        "safety_copy": [111, 112],
        "quarantine": [112],
    }.items():
        assert (
            sorted(
                row.click_id
                for row in reopen_store(store)
                .read(table)
                .filter("campaign = 7")
                .collect()
            )
            == expected_ids
        )


def test_run_raises_when_store_is_missing(spark, tmp_path):
    with pytest.raises(StoreError, match="no store"):
        compact(spark, str(tmp_path), NOW)


@pytest.fixture
def history(tmp_path) -> str:
    return write_parquet_file(tmp_path / "history.parquet", "click_history", CLICKS)


def test_backfill_counts_up_to_snapshot_and_queues_remaining_clicks(
    spark, tmp_path, history
):
    store = backfill(spark, history, str(tmp_path / "store"), NOW, up_to=108)
    counts = read_click_counts(store)

    assert {key[2] for key in counts if key[1] == "day"} == {"2024-02-14", "2024-03-15"}
    assert counts[2, "month", "2022-02-01"] == 1
    assert sorted(collect_row_counts(store.read("dict_browser"))) == [
        (1, "CHROME"),
        (2, "Firefox"),
        (3, "Otter"),
        (4, "Safari"),
    ]
    assert read_run_log(store) == [(1, 0, 0), (2, 108, 0)]
    assert (
        read_click_ids(store, "click_queue"),
        read_click_ids(store, "quarantine"),
    ) == ([110], [108])
    assert spark.read.parquet(history).count() == len(CLICKS)
    with pytest.raises(StoreError, match="already"):
        backfill(spark, history, store.root, NOW)


@pytest.mark.parametrize(
    ("up_to", "counted", "quarantined", "queued", "checkpoint"),
    [
        (None, 4, [3, 3, 6], [], 6),
        (3, 3, [3, 3], [5, 6], 3),
        (0, 0, [], [None, None, 1, 1, 2, 3, 3, 5, 6], 0),
    ],
)
def test_backfill_keeps_duplicate_ids_and_skips_null_ids(
    spark, tmp_path, up_to, counted, quarantined, queued, checkpoint
):
    valid_clicks = [
        click(1),
        click(1),
        click(2, "2020-01-01", browser=None, referrer=None),
        click(5),
    ]
    invalid_clicks = [
        click(None),
        click(None, None),
        click(3, url_id=None),
        click(3, None),
        click(6, owner_id=None),
    ]
    history_path = write_parquet_file(
        tmp_path / "history.parquet", "click_history", valid_clicks + invalid_clicks
    )
    store = backfill(spark, history_path, str(tmp_path / "store"), NOW, up_to=up_to)
    assert (
        sum(
            clicks
            for key, clicks in read_click_counts(store).items()
            if key[1] == "year"
        )
        == counted
    )
    assert read_click_ids(store, "quarantine") == quarantined
    assert collect_row_counts(store.read("click_queue"), "click_id") == Counter(
        (click_id,) for click_id in queued
    )
    assert read_run_log(store)[-1] == (2, checkpoint, 0)


def test_backfill_does_not_publish_on_totals_mismatch(
    spark, tmp_path, history, monkeypatch
):
    monkeypatch.setattr(
        fold,
        "clicks_by_period",
        lambda df: rollups.clicks_by_period(df.filter("click_id > 99")),
    )
    with pytest.raises(TotalsMismatchError):
        backfill(spark, history, str(tmp_path / "store"), NOW)
    assert Store(spark, str(tmp_path / "store")).version == 0


def test_backfill_rejects_history_missing_required_column(spark, tmp_path):
    make_df(spark, "click_history", CLICKS).drop("owner_id").write.parquet(
        str(tmp_path / "history")
    )
    with pytest.raises(SchemaError, match="owner_id"):
        backfill(spark, str(tmp_path / "history"), str(tmp_path / "store"), NOW)


def test_backfill_accepts_32_bit_ids_and_missing_visitor_column(spark, tmp_path):
    int32_columns = {
        name: F.col(name).cast("int") for name in ("click_id", "url_id", "owner_id")
    }
    make_df(spark, "click_history", CLICKS).withColumns(int32_columns).drop(
        "visitor"
    ).write.parquet(str(tmp_path / "history"))
    store = backfill(spark, str(tmp_path / "history"), str(tmp_path / "store"), NOW)
    assert read_click_counts(store)[1, "year", "2024-01-01"] == 6
