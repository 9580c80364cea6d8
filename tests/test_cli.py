"""End-to-end CLI tests covering the store lifecycle."""

import pytest

from clickfold.cli import COMMANDS, main
from clickfold.queries.reports import audit_dimension_totals
from clickfold.sources.store import Store
from tests.sites import (
    click,
    read_click_counts,
    read_click_ids,
    collect_row_counts,
    write_parquet_file,
)

RUN_AT_ARGS = ("--run-at", "2024-03-15T12:00")


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_backfill_load_compact_and_report(spark, tmp_path, capsys):
    root = tmp_path / "store"
    run(
        "backfill",
        root,
        write_parquet_file(
            tmp_path / "history.parquet", "click_history", [click(1), click(2)]
        ),
        *RUN_AT_ARGS,
    )
    write_parquet_file(
        tmp_path / "landing" / "a.parquet",
        "click_queue",
        [click(3), click(4, url_id=2)],
    )
    run("load", root, tmp_path / "landing")
    store = Store(spark, str(root))

    run("compact", root, *RUN_AT_ARGS, "--catch-up", "--maintenance")
    assert read_click_ids(store, "click_queue") == [3, 4]
    run("compact", root, *RUN_AT_ARGS, "--span", 0, "--no-safety-copy")
    assert (
        read_click_ids(store, "click_archive"),
        read_click_ids(store, "safety_copy"),
    ) == ([3, 4], [])

    run(
        "drop-deleted-links",
        root,
        write_parquet_file(tmp_path / "links.parquet", "short_links", [(1, 10, None)]),
    )
    run("query", "link_stats_page", root, *RUN_AT_ARGS, "--out", tmp_path / "page")
    assert list(collect_row_counts(spark.read.parquet(str(tmp_path / "page")))) == [
        (1, 3, 3, "Otter", "Plan", "Peru", "")
    ]

    run("lookup", root, "--link", 1, "--out", tmp_path / "found")
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "found")), "clicks"
    ) == {(3,): 7}
    run("changes", root, tmp_path / "changes", "--since", store.version)
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/changes/time_counts.parquet"), "new_clicks"
    ) == {(3,): 3}

    capsys.readouterr()
    run("obsolete", root, "--grace", 0)
    assert f"{root}/time_counts/" in capsys.readouterr().out
    run("compact", root, *RUN_AT_ARGS, "--reclaim", 0)
    run("obsolete", root, "--grace", 0)
    assert capsys.readouterr().out == ""


def test_release_counts_clicks_quarantined_by_backfill(spark, tmp_path):
    root = tmp_path / "store"
    clicks = [click(1), click(2, "2024-03-01", owner_id=None)]
    run(
        "backfill",
        root,
        write_parquet_file(tmp_path / "history.parquet", "click_history", clicks),
        *RUN_AT_ARGS,
    )
    links_path = write_parquet_file(
        tmp_path / "links.parquet", "short_links", [(1, 10, None)]
    )
    run("release", root, links_path, *RUN_AT_ARGS, "--admit-days", 7)
    counts = read_click_counts(Store(spark, str(root)))
    assert (
        counts[1, "month", "2024-03-01"] == 2 and (1, "day", "2024-03-01") not in counts
    )


def test_adopt_and_repair(spark, tmp_path, awkward_site):
    run("adopt", tmp_path, awkward_site)
    counts_before = read_click_counts(Store(spark, str(tmp_path)))
    for command in ("repair", "vacuum", "restore", "pack", "rebucket", "usage"):
        run(command, tmp_path)
    assert read_click_counts(Store(spark, str(tmp_path))) == counts_before


def test_stream_and_monitor(spark, tmp_path):
    write_parquet_file(
        tmp_path / "landing" / "a.parquet", "click_queue", [click(1), click(2)]
    )
    run("stream", tmp_path / "store", tmp_path / "landing")
    run("hand-back", tmp_path / "store")
    assert (
        read_click_counts(Store(spark, str(tmp_path / "store")))[
            1, "year", "2024-01-01"
        ]
        == 2
    )

    run(
        "monitor",
        "hourly-link-clicks",
        tmp_path / "hours",
        "--source",
        tmp_path / "landing",
    )
    run("monitor", "hourly-link-clicks", tmp_path / "hours", "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).first().clicks == 2


def test_clicks_round_trip_through_migrate_merge_dump_and_load(spark, tmp_path):
    history_path = write_parquet_file(
        tmp_path / "history.parquet",
        "click_history",
        [click(1, referrer="a\tb"), click(2, os=None)],
    )
    run("migrate", history_path, tmp_path / "migrated")
    run("merge-files", tmp_path / "migrated", tmp_path / "merged")
    run("dump", tmp_path / "merged", tmp_path / "dump")
    run("load", tmp_path / "store", tmp_path / "dump", "--text")
    assert collect_row_counts(
        Store(spark, str(tmp_path / "store")).read("click_queue")
    ) == collect_row_counts(spark.read.parquet(history_path))


def test_report_on_clustered_copy_matches_source(spark, tmp_path, awkward_site):
    run("cluster", awkward_site, tmp_path)
    assert collect_row_counts(
        audit_dimension_totals(spark, str(tmp_path))
    ) == collect_row_counts(audit_dimension_totals(spark, awkward_site))


def test_missing_store_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="holds no store"):
        run("compact", tmp_path)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"usage: clickfold {command}" in capsys.readouterr().out
