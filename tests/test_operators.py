"""Test batch bounds, retention, merges and dictionaries against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from clickfold.operators import (
    archive,
    batches,
    dictionaries,
    merges,
    retention,
    run_log,
)
from clickfold.operators.batches import EMPTY_ID_RANGE, IdRange
from clickfold.operators.clicks import conform_clicks, get_uncountable_clicks
from clickfold.reports.raw import late_clicks
from clickfold.schemas import TIME_KEY, SchemaError
from clickfold.settings import RunPolicy
from tests.sites import NOW, click, make_df, collect_row_counts

TODAY = NOW.date()


@pytest.mark.parametrize(
    ("checkpoint", "queued", "span", "counted", "purged"),
    [
        pytest.param(
            0, IdRange(1, 25), 10, IdRange(1, 10), IdRange(1, 10), id="capped"
        ),
        pytest.param(
            20, IdRange(21, 25), 10, IdRange(21, 25), IdRange(21, 25), id="tail"
        ),
        pytest.param(
            20, IdRange(1, 25), 10, IdRange(21, 25), IdRange(1, 11), id="purge backlog"
        ),
        pytest.param(
            20, IdRange(1, 95), None, IdRange(21, 95), IdRange(1, 95), id="unbounded"
        ),
        pytest.param(0, IdRange(50, 55), 10, IdRange(1, 10), None, id="gap in the ids"),
        pytest.param(25, EMPTY_ID_RANGE, 10, IdRange(26, 25), None, id="empty queue"),
        pytest.param(
            25,
            IdRange(3, 5),
            10,
            IdRange(26, 25),
            IdRange(3, 5),
            id="only processed rows",
        ),
    ],
)
def test_batch_and_purge_bounds(checkpoint, queued, span, counted, purged):
    assert batches.batch_bounds(queued, checkpoint, span) == counted
    assert (batches.purge_bounds(queued, counted.hi, span) or None) == purged


def test_run_policy_rejects_zero_span():
    with pytest.raises(ValueError, match="span"):
        RunPolicy(span=0)


@pytest.mark.parametrize(
    ("as_of", "first_month"),
    [
        (date(2024, 3, 1), date(2022, 2, 1)),
        (date(2024, 3, 2), date(2022, 3, 1)),
        (date(2024, 3, 31), date(2022, 3, 1)),
    ],
)
def test_monthly_counts_expire_on_second_day_of_month(spark, as_of, first_month):
    monthly_df = make_df(
        spark,
        "time_counts",
        [(1, 1, 2, date(2022, month, 1), 1) for month in (1, 2, 3, 4)],
    )
    assert (
        min(
            row.bucket
            for row in retention.expire_time_counts(monthly_df, as_of).collect()
        )
        == first_month
    )


def test_daily_counts_are_admitted_for_30_days_and_retained_for_62(spark):
    daily_df = make_df(
        spark,
        "time_counts",
        [(1, age, 1, TODAY - timedelta(days=age), 1) for age in (-9, 30, 31, 62, 63)],
    )
    assert sorted(
        row.url_id for row in retention.admit_recent_days(daily_df, TODAY).collect()
    ) == [-9, 30]
    assert sorted(
        row.url_id for row in retention.expire_time_counts(daily_df, TODAY).collect()
    ) == [-9, 30, 31, 62]


def test_merge_updates_existing_days_but_inserts_only_recent_days(spark):
    recent_day = date(2024, 2, 14)
    old_day = date(2024, 2, 13)
    duplicate_key_rows = [(9, 1, 1, old_day, 1), (8, 1, 1, old_day, 2)]
    stored_df = make_df(
        spark,
        "time_counts",
        [(8, 1, 1, recent_day, 1), *duplicate_key_rows, (8, 3, 1, old_day, 7)],
    )
    delta_df = make_df(
        spark,
        "time_counts",
        [(5, url_id, 1, day, 10) for url_id in (1, 2) for day in (recent_day, old_day)],
    )
    assert set(
        collect_row_counts(merges.merge_time_counts(stored_df, delta_df, TODAY))
    ) == {
        (1, 1, recent_day, 8, 11, 10),
        (1, 1, old_day, 8, 13, 10),
        (2, 1, recent_day, 5, 10, 10),
        (3, 1, old_day, 8, 7, 0),
    }


def test_subtract_counts_ignores_unmatched_keys_and_drops_non_positive_counts(spark):
    stored_df = make_df(
        spark, "time_counts", [(8, url_id, 1, TODAY, url_id) for url_id in (1, 2, 3)]
    )
    delta_df = make_df(
        spark, "time_counts", [(5, url_id, 1, TODAY, 2) for url_id in (1, 2, 3, 4)]
    )
    assert list(
        collect_row_counts(merges.subtract_counts(stored_df, delta_df, TIME_KEY))
    ) == [(3, 1, TODAY, 8, 1, 2)]


def test_checkpoint_is_preserved_when_all_log_rows_expire(spark):
    log_df = make_df(
        spark,
        "run_log",
        [(4, 90, datetime(2024, 1, 1), 3), (5, 70, datetime(2024, 1, 2), 0)],
    )
    assert list(
        collect_row_counts(
            run_log.record_run(log_df, run_log.log_position(log_df), None, NOW)
        )
    ) == [(6, 90, NOW, 0)]


def make_stacked_dictionary(spark, entries):
    return make_df(spark, "dict_browser", entries).selectExpr(
        "'browser' AS dimension", "*"
    )


def test_extend_dictionary_preserves_existing_entries_and_is_idempotent(spark):
    browsers = ["otter", "Zebu ", "ZEBÚ", "ápex", "", None]
    clicks_df = make_df(
        spark,
        "click_queue",
        [click(n, browser=name) for n, name in enumerate(browsers)],
    )
    stored_df = make_stacked_dictionary(spark, [(3, "OTTER "), (7, None)])
    extended_df = dictionaries.extend_dictionary(
        stored_df, clicks_df, ["browser"]
    ).drop("is_new")
    assert sorted(collect_row_counts(extended_df, "value_id", "value")) == [
        (3, "OTTER "),
        (7, None),
        (8, ""),
        (9, "ápex"),
        (10, "ZEBÚ"),
    ]
    assert (
        dictionaries.extend_dictionary(extended_df, clicks_df, ["browser"])
        .filter("is_new")
        .isEmpty()
    )


def test_assign_ids_does_not_reuse_orphaned_counter_id(spark):
    values_df = dictionaries.spellings(
        make_df(spark, "click_queue", [click(1, browser="Zebu")]), ["browser"]
    )
    orphan_df = make_df(spark, "dimension_counts", [(10, 1, "browser", 4, 99)])
    assignment = dictionaries.assign_ids(
        values_df, make_stacked_dictionary(spark, [(3, "Otter")]), orphan_df
    )
    assert list(collect_row_counts(assignment.new_entries)) == [("browser", 5, "Zebu")]


def test_archive_weekly_is_idempotent_and_drops_stale_rows_after_skipped_week(spark):
    existing_df = make_df(
        spark,
        "click_archive",
        [{**click(n), "archive_week": n, "slot": "odd"} for n in (2825, 2827)],
    )
    clicks_df = make_df(spark, "click_queue", [click(2827), click(3000, "1999-01-01")])
    archived_df = archive.archive_weekly(existing_df, clicks_df, TODAY)
    assert sorted(
        collect_row_counts(archived_df, "click_id", "archive_week", "slot").elements()
    ) == [
        (2827, 2827, "odd"),
        (2827, 2828, "even"),
        (3000, 2828, "even"),
    ]
    assert collect_row_counts(
        archive.archive_weekly(archived_df, clicks_df, TODAY)
    ) == collect_row_counts(archived_df)


def test_defect_reports_first_null_required_column(spark):
    clicks = [
        click(1, None, url_id=None, owner_id=None),
        click(2, None, owner_id=None),
        click(3, None),
        click(4),
    ]
    actual = collect_row_counts(
        get_uncountable_clicks(make_df(spark, "click_queue", clicks)),
        "click_id",
        "defect",
    )
    assert sorted(actual) == [(1, "no_link"), (2, "no_owner"), (3, "no_time")]


def test_conform_clicks_upcasts_renames_and_truncates_idempotently(spark):
    raw_df = make_df(
        spark,
        "click_queue",
        [click(1, os="é" * 51), click(2, os=None, country="c" * 50)],
    )
    conformed_df = conform_clicks(
        raw_df.selectExpr("int(click_id) AS id", *raw_df.columns[1:]),
        {"id": "click_id"},
    )
    assert conformed_df.dtypes == [*raw_df.dtypes, ("truncated", "boolean")]
    assert sorted(collect_row_counts(conformed_df, "click_id", "os", "truncated")) == [
        (1, "é" * 50, True),
        (2, None, False),
    ]
    assert collect_row_counts(
        conform_clicks(conformed_df), *raw_df.columns
    ) == collect_row_counts(conformed_df, *raw_df.columns)


def test_conform_clicks_rejects_missing_required_columns(spark):
    with pytest.raises(SchemaError, match="owner_id, os"):
        conform_clicks(make_df(spark, "click_queue", []).drop("owner_id", "os"))


@pytest.mark.parametrize(("per_day", "days"), [(10, 365), (100, 365), (100_000, 32)])
def test_late_clicks_reports_only_delayed_clicks_at_any_traffic_volume(
    spark, per_day, days
):
    arrivals_df = spark.range(per_day * days).selectExpr(
        "id AS click_id",
        f"TIMESTAMP_NTZ '2023-01-01 12:00' + make_dt_interval(id DIV {per_day}) AS arrived_at",
    )
    delay_expr = "CASE click_id WHEN 3 THEN 30 WHEN 4 THEN 31 WHEN 5 THEN 63 ELSE 0 END"
    clicks_df = arrivals_df.selectExpr(
        "click_id", f"arrived_at - make_dt_interval({delay_expr}) AS clicked_at"
    )
    first_month, *later_months = sorted(
        collect_row_counts(late_clicks(clicks_df, arrivals_df))
    )
    assert first_month == (date(2023, 1, 1), 31 * per_day, 2, 1, 63)
    assert [row[2:] for row in later_months] == [(0, 0, 0)] * (days // 32)
