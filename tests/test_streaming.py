"""Tests for streaming queries across multiple micro-batches, failures and restarts."""

from dataclasses import replace
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from clickfold.plans.compaction import compact
from clickfold.plans.fold import JobInterrupted
from clickfold.settings import STREAMING_POLICY
from clickfold.sources.store import Store, StoreError
from clickfold.streaming import compaction, monitors
from clickfold.streaming.compaction import hand_back, start_archiving, start_compaction
from clickfold.streaming.runner import STATE_STORE_SETTINGS, read_click_stream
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


class ClickFileFeed:
    """File stream source in which each ``deliver`` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder):
        self.folder = folder
        folder.mkdir()
        self.stream = read_click_stream(spark, str(folder), files_per_batch=1)

    def deliver(self, *clicks):
        write_parquet_file(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            "click_queue",
            clicks,
        )
        return self.stream


@pytest.fixture
def feed(spark, tmp_path) -> ClickFileFeed:
    return ClickFileFeed(spark, tmp_path / "feed")


def crash(batch_id: int) -> None:
    raise JobInterrupted("crashed after publishing")


def test_stream_resumes_from_scheduled_run_and_counts_replayed_batch_once(
    spark, tmp_path, feed
):
    first_batch = [click(30), click(9), click(31, None)]
    second_batch = [click(11, "2020-05-05", browser="OTTER"), click(12, os="New")]
    tables = {"run_log": [(1, 10, NOW, 0)], "dict_browser": [(4, "otter")]}
    scheduled_store = make_store(
        spark,
        tmp_path / "scheduled",
        **tables,
        click_queue=[*first_batch, *second_batch],
    )
    compact(spark, scheduled_store.root, NOW)

    store = make_store(spark, tmp_path, **tables)
    with pytest.raises(StreamingQueryException, match="crashed"):
        start_compaction(
            feed.deliver(*first_batch), store.root, lambda: NOW, after_batch=crash
        ).awaitTermination()
    entries_before_restart = set(collect_row_counts(reopen_store(store).dictionary()))
    policy = replace(STREAMING_POLICY, archive=True, append_increments=True)
    start_compaction(
        feed.deliver(*second_batch), store.root, lambda: NOW, policy
    ).awaitTermination()

    assert read_click_counts(store) == read_click_counts(scheduled_store)
    assert entries_before_restart < set(
        collect_row_counts(reopen_store(store).dictionary())
    )
    assert (
        read_click_ids(store, "quarantine"),
        read_click_ids(store, "click_archive"),
    ) == ([31], [11, 12])
    assert sorted(
        collect_row_counts(
            reopen_store(store).read("run_log"), "run_id", "last_click_id"
        )
    ) == [(1, 10), (2, 31), (3, 31)]


def test_stream_quarantines_clicks_without_id(spark, tmp_path, feed):
    store = Store(spark, str(tmp_path / "store"))
    feed.deliver(click(1), click(None))
    start_compaction(
        feed.deliver(click(None, url_id=2)), store.root, lambda: NOW
    ).awaitTermination()
    assert collect_row_counts(
        reopen_store(store).read("quarantine"), "url_id", "defect"
    ) == {(1, "no_id"): 1, (2, "no_id"): 1}
    assert set(read_click_counts(store).values()) == {1}


@pytest.mark.parametrize("safety_copy", [False, True])
def test_stream_caches_full_rows_only_for_quarantine_and_safety_copy(
    spark, tmp_path, feed, safety_copy
):
    referrer_url = "https://a.example/x?q=1"
    valid_clicks = [
        click(1, referrer=referrer_url),
        click(1, referrer=referrer_url),
        click(2, referrer=None, browser=None),
    ]
    invalid_clicks = [
        click(3, None, referrer=referrer_url),
        click(None, referrer=referrer_url),
        click(4, url_id=None, referrer=None),
    ]
    store = Store(spark, str(tmp_path / "store"))
    policy = replace(STREAMING_POLICY, safety_copy=safety_copy)
    with patch.object(compaction, "cached", wraps=compaction.cached) as cache_spy:
        start_compaction(
            feed.deliver(*valid_clicks, *invalid_clicks),
            store.root,
            lambda: NOW,
            policy,
        ).awaitTermination()

    full_rows_df = cache_spy.call_args.args[0].filter(
        f"visitor IS NOT NULL OR referrer = '{referrer_url}'"
    )
    assert collect_row_counts(full_rows_df) == collect_row_counts(
        make_df(
            spark,
            "click_queue",
            valid_clicks + invalid_clicks if safety_copy else invalid_clicks,
        )
    )
    assert collect_row_counts(
        reopen_store(store).read("quarantine"), *full_rows_df.columns
    ) == collect_row_counts(make_df(spark, "click_queue", invalid_clicks))
    assert collect_row_counts(reopen_store(store).read("safety_copy")) == (
        collect_row_counts(full_rows_df) if safety_copy else {}
    )
    counts = read_click_counts(store)
    assert (
        counts[1, "referrer", "https://a.example"],
        counts[1, "year", "2024-01-01"],
    ) == (2, 3)


def test_scheduled_runs_are_rejected_until_stream_releases_store(spark, tmp_path, feed):
    store = make_store(spark, tmp_path, click_queue=[])
    start_compaction(feed.stream, store.root).awaitTermination()
    with pytest.raises(StoreError, match="stream"):
        compact(spark, store.root, NOW)
    hand_back(reopen_store(store))
    assert compact(spark, store.root, NOW).drained


def test_stream_fails_to_start_while_clicks_are_queued(spark, tmp_path, feed):
    with pytest.raises(StoreError, match="catch up"):
        start_compaction(
            feed.stream, make_store(spark, tmp_path, click_queue=[click(1)]).root
        )


def test_archive_stream_resumes_and_rotates_weekly(spark, tmp_path, feed):
    store = Store(spark, str(tmp_path / "archive"))
    with pytest.raises(StreamingQueryException, match="crashed"):
        start_archiving(
            feed.deliver(click(1, None)), store.root, lambda: NOW, after_batch=crash
        ).awaitTermination()
    start_archiving(
        feed.deliver(click(2)), store.root, lambda: NOW + timedelta(weeks=1)
    ).awaitTermination()
    assert read_click_ids(store, "click_archive") == [1, 2]
    assert (
        spark.read.parquet(f"{store.root}/click_archive/*/week_number=2829")
        .first()
        .click_id
        == 2
    )

    start_archiving(
        feed.deliver(click(3)), store.root, lambda: NOW + timedelta(weeks=2)
    ).awaitTermination()
    archived_rows = collect_row_counts(
        reopen_store(store).read("click_archive"),
        "click_id",
        "archive_week",
        "slot",
        "visitor",
    )
    assert sorted(archived_rows.elements()) == [
        (2, 2829, "odd", "v2"),
        (3, 2830, "even", "v3"),
    ]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, feed):
    store = Store(spark, str(tmp_path / "archive"))
    query = start_archiving(
        feed.stream, store.root, lambda: NOW, interval="100 milliseconds"
    )
    try:
        for click_id in (1, 2):
            feed.deliver(click(click_id))
            query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_click_ids(store, "click_archive") == [1, 2]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_clicks(
    spark, tmp_path, feed
):
    store = Store(spark, str(tmp_path / "archive"))
    store.marks["last batch of archive"] = 0
    store.publish()
    with pytest.raises(StoreError, match="progress"):
        start_archiving(feed.deliver(click(1)), store.root)


def test_site_traffic_counts_distinct_links_per_hour_across_batches(
    spark, tmp_path, feed
):
    monitor = monitors.SiteTraffic(spark, str(tmp_path / "monitor"))
    future_hour = datetime(2030, 1, 1)
    late_hour = datetime(2024, 3, 10, 2)
    assert monitor.result().isEmpty()

    first_df = monitor.run(
        feed.deliver(click(1), click(2), click(3, future_hour), click(4, None))
    )
    assert sorted(collect_row_counts(first_df)) == [
        (NOW, 2, 0, 1),
        (future_hour, 1, 0, 1),
    ]
    second_df = monitor.run(
        feed.deliver(
            click(5),
            click(6, url_id=2),
            click(7, late_hour.replace(minute=59), owner_id=None),
        )
    )
    assert sorted(collect_row_counts(second_df)) == [
        (late_hour, 0, 1, 0),
        (NOW, 4, 0, 2),
        (future_hour, 1, 0, 1),
    ]
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_SETTINGS)


def test_hourly_link_clicks_deduplicates_replayed_clicks(spark, tmp_path, feed):
    for _ in range(2):
        feed.deliver(
            click(1), click(1, visitor="other"), click(2), click(3, owner_id=None)
        )
    result_df = monitors.HourlyLinkClicks(spark, str(tmp_path / "monitor")).run(
        feed.stream
    )
    assert list(collect_row_counts(result_df)) == [(1, NOW, 2)]


def test_click_flood_is_detected_when_last_click_arrives_late(spark, tmp_path, feed):
    monitor = monitors.ClickFloodMonitor(spark, str(tmp_path / "monitor"), threshold=3)
    midnight = datetime(2024, 3, 1)
    early_clicks = [
        click(1, midnight - timedelta(minutes=5), visitor="a"),
        click(2, midnight, visitor="a"),
    ]
    assert monitor.run(
        feed.deliver(
            *early_clicks, click(3, midnight, visitor="A"), click(4, "2030-01-01")
        )
    ).isEmpty()

    late_clicks = [
        click(n, midnight + timedelta(seconds=n), visitor="a") for n in (299, 300)
    ]
    assert sorted(collect_row_counts(monitor.run(feed.deliver(*late_clicks)))) == [
        (1, "a", midnight - timedelta(minutes=5), 3),
        (1, "a", midnight, 3),
    ]


def test_new_referrer_keeps_min_raw_value_across_batches(spark, tmp_path, feed):
    feed.deliver(
        click(5, None, referrer="https://né.example/a"),
        click(6, referrer="HTTPS://OLD.example/b"),
    )
    feed.deliver(click(7, referrer="https://NE.example"), click(8, referrer=None))
    known_referrers_df = make_df(spark, "dict_referrer", [(1, "https://old.example ")])
    result_df = monitors.NewReferrerMonitor(
        spark, str(tmp_path / "monitor"), known_referrers_df
    ).run(feed.stream)
    assert list(collect_row_counts(result_df)) == [("https://NE.example", 2, 5, NOW)]


@pytest.mark.parametrize("max_parts", [1, 64])
def test_dead_link_clicks_accumulate_across_batches(spark, tmp_path, feed, max_parts):
    for first_id in (1, 11):
        feed.deliver(
            click(first_id),
            click(first_id + 1, NOW - timedelta(seconds=1)),
            click(first_id + 2, url_id=2),
        )
    links = [(1, 10, NOW)]
    monitor = monitors.DeadLinkClicksMonitor(
        spark, str(tmp_path / "monitor"), lambda: make_df(spark, "short_links", links)
    )
    monitor.max_parts = max_parts
    result_df = monitor.run(feed.stream)
    assert sorted(collect_row_counts(result_df)) == [
        (1, NOW.date(), "expired", 2, NOW),
        (2, NOW.date(), "deleted", 2, NOW),
    ]


def test_monitor_compacts_output_and_keeps_latest_row_per_key(spark, tmp_path, feed):
    for click_id in range(4):
        feed.deliver(click(click_id, visitor="a"))
    monitor = monitors.ClickFloodMonitor(
        spark, str(tmp_path / "monitor"), threshold=1, steps=1
    )
    monitor.max_parts = 2
    assert list(collect_row_counts(monitor.run(feed.stream))) == [(1, "a", NOW, 4)]
    assert len(Store(spark, monitor.root).locations(monitor.table)) == 2


def test_link_created_between_batches_is_not_reported_as_dead(spark, tmp_path, feed):
    link_snapshots = iter([[(1, 10, None)], [(1, 10, None), (2, 10, None)]])
    folder = str(tmp_path / "monitor")
    monitor = monitors.DeadLinkClicksMonitor(
        spark, folder, lambda: make_df(spark, "short_links", next(link_snapshots))
    )
    monitor.run(feed.deliver(click(1)))
    assert monitor.run(feed.deliver(click(2, url_id=2))).isEmpty()


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(monitors.SiteTraffic, (NOW, 5, 0, 1)), (monitors.HourlyLinkClicks, (1, NOW, 3))],
)
def test_batch_is_counted_exactly_once_on_crash_before_or_after_publish(
    spark, tmp_path, feed, kind, expected
):
    class CrashBeforePublishMonitor(kind):
        def finish_batch(self, batch_df):
            super().finish_batch(batch_df).collect()
            raise JobInterrupted("crashed with the state saved but nothing published")

    monitor = kind(spark, str(tmp_path / "monitor"))
    with pytest.raises(StreamingQueryException, match="crashed"):
        CrashBeforePublishMonitor(spark, monitor.root).run(feed.deliver(click(1)))
    monitor.run(feed.stream)
    with pytest.raises(StreamingQueryException, match="crashed"):
        monitor.start(
            feed.deliver(click(1), click(2)), after_batch=crash
        ).awaitTermination()
    assert list(collect_row_counts(monitor.run(feed.deliver(click(2), click(3))))) == [
        expected
    ]
