"""Test importing and exporting tables in the application's schema, using test doubles for the database."""

from unittest.mock import MagicMock

from clickfold.operators.rollups import sum_counts
from clickfold.plans.exchange import export_counters, import_counters, pull_clicks
from clickfold.schemas import COUNTER_KEYS
from clickfold.sources.database import Database
from clickfold.sources.store import Store, open_tables
from tests.sites import (
    NOW,
    click,
    make_df,
    read_click_ids,
    make_store,
    collect_row_counts,
)


class InMemoryTables(dict):
    def read(self, table, key, above=None):
        return self[table] if above is None else self[table].filter(f"{key} > {above}")

    def write(self, table, df):
        self[table] = df


def test_counters_round_trip_through_export_and_import(spark, tmp_path, awkward_site):
    source = open_tables(spark, awkward_site)
    database = InMemoryTables()
    store = Store(spark, str(tmp_path))
    export_counters(source, database)
    assert set(database["t_click_url"].columns) == {
        "userid",
        "urlid",
        "type",
        "date",
        "clicks",
    }
    assert set(database["t_click_os"].columns) == {"userid", "urlid", "os", "clicks"}

    import_counters(store, database)
    assert collect_row_counts(store.dictionary()) == collect_row_counts(
        source.dictionary()
    )
    assert collect_row_counts(store.read("run_log")) == collect_row_counts(
        source.read("run_log")
    )
    for table, key in COUNTER_KEYS.items():
        assert collect_row_counts(store.read(table)) == collect_row_counts(
            sum_counts(source.read(table), key), *store.read(table).columns
        )


def test_pull_clicks_skips_already_counted_or_queued_clicks(spark, tmp_path):
    store = make_store(spark, tmp_path, run_log=[(1, 2, NOW, 0)])
    source_columns = [
        "id",
        "urlid",
        "urluserid",
        "date",
        "browser",
        "os",
        "country",
        "referer",
        "ip",
    ]
    for last_id in (3, 5, 5):
        raw_df = make_df(
            spark, "click_queue", [click(n + 1) for n in range(last_id)]
        ).toDF(*source_columns)
        pull_clicks(store, InMemoryTables(stats=raw_df))
    assert read_click_ids(store, "click_queue") == [3, 4, 5]
    assert sorted(collect_row_counts(store.read("click_queue"), "ip")) == [
        ("v3",),
        ("v4",),
        ("v5",),
    ]


def test_jdbc_read_is_partitioned_within_precomputed_bounds(spark):
    mock_spark = MagicMock()
    reader = mock_spark.read.format.return_value
    reader.option.return_value = reader.options.return_value = reader
    reader.load.side_effect = [spark.sql("SELECT 11, 13"), spark.range(20)]

    result_df = Database(mock_spark, "jdbc:example", "site_", connections=4).read(
        "stats", "id", above=10
    )
    reader.option.assert_any_call(
        "query", "SELECT MIN(id) AS lo, MAX(id) AS hi FROM site_stats WHERE id > 10"
    )
    reader.options.assert_called_with(
        partitionColumn="id", lowerBound=11, upperBound=13, numPartitions=4
    )
    assert [row.id for row in result_df.collect()] == [11, 12, 13]
