"""Queries that replay a stored click table through the streaming monitors."""

from pyspark.sql import DataFrame, SparkSession

from clickfold.runtime import new_scratch_folder
from clickfold.sources.store import open_tables
from clickfold.sources.tables import Tables
from clickfold.streaming import monitors
from clickfold.streaming.runner import read_click_stream


def _replay_table(
    monitor: monitors.Monitor, tables: Tables, table_name: str
) -> DataFrame:
    paths = tables.locations(table_name)
    return (
        monitor.run(read_click_stream(tables.spark, paths))
        if paths
        else monitor.result()
    )


def stream_new_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referrers in the click queue that are not in the dictionary."""
    tables = open_tables(spark, data_dir)
    monitor = monitors.NewReferrerMonitor(
        spark, new_scratch_folder(spark, "new_referrers"), tables.read("dict_referrer")
    )
    return _replay_table(monitor, tables, "click_queue")


def stream_dead_link_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queued clicks on expired or deleted links, per link and day."""
    tables = open_tables(spark, data_dir)
    scratch_dir = new_scratch_folder(spark, "dead_link_clicks")
    monitor = monitors.DeadLinkClicksMonitor(
        spark, scratch_dir, lambda: tables.read("short_links")
    )
    return _replay_table(monitor, tables, "click_queue")


def stream_click_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute windows in the click history in which a single visitor flooded a link with clicks."""
    monitor = monitors.ClickFloodMonitor(
        spark, new_scratch_folder(spark, "click_floods")
    )
    return _replay_table(monitor, open_tables(spark, data_dir), "click_history")
