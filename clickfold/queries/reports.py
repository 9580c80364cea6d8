"""Exact reports and audits. ``url_id`` and ``owner_id`` are optional filters; omit them for all links or owners."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clickfold.models import link_groups
from clickfold.operators.batches import pending_clicks
from clickfold.queries.inputs import (
    COUNTER_TABLE_NAMES,
    LAST_DAY,
    RUN_AT,
    checkpoint,
    read_valid_history,
    read,
)
from clickfold.reports import audits, links, owners, raw, site
from clickfold.sources.store import open_tables


def link_stats_page(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    url_id: int | None = None,
) -> DataFrame:
    """Return each link's click totals and its top browser, OS, country and referrer."""
    tables = open_tables(spark, data_dir)
    time_counts, dimension_counts = (
        tables.read_only(table, url_id) for table in COUNTER_TABLE_NAMES
    )
    return links.link_stats_page(
        time_counts,
        dimension_counts,
        tables.dictionary(),
        month=last_day.replace(day=1),
    )


def live_link_totals(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    url_id: int | None = None,
) -> DataFrame:
    """Return current totals per link: the stored counters plus the clicks not yet compacted."""
    tables = open_tables(spark, data_dir)
    pending = pending_clicks(
        tables.read_only("click_queue", url_id), tables.read("run_log")
    )
    return links.live_link_totals(
        tables.read_only("time_counts", url_id), pending, run_at.date()
    )


def link_daily_chart(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    url_id: int | None = None,
) -> DataFrame:
    """Return a zero-filled 30-day click series for every active link."""
    return links.link_daily_chart(
        open_tables(spark, data_dir).read_only("time_counts", url_id), last_day
    )


def link_timeline(
    spark: SparkSession, data_dir: str, url_id: int | None = None
) -> DataFrame:
    """Return each link's history at the finest retained grain, without double counting."""
    return links.link_timeline(
        open_tables(spark, data_dir).read_only("time_counts", url_id)
    )


def trending_links(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Rank links by their click gain in the last 31 days compared with the previous 31."""
    return links.trending_links(read(spark, data_dir, "time_counts"), last_day)


def link_top_referrers(
    spark: SparkSession, data_dir: str, url_id: int | None = None
) -> DataFrame:
    """Return each link's top five referrers, with the rest aggregated into one row."""
    tables = open_tables(spark, data_dir)
    return links.link_top_referrers(
        tables.read_only("dimension_counts", url_id), tables.read("dict_referrer")
    )


def owner_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    last_day: date = LAST_DAY,
    owner_id: int | None = None,
) -> DataFrame:
    """Summarize each owner's links and clicks for their account page."""
    tables = open_tables(spark, data_dir)
    short_links = tables.read_only("short_links", owner_id=owner_id)
    return owners.owner_dashboard(
        short_links, tables.read("time_counts"), run_at, last_day
    )


def owner_monthly_growth(
    spark: SparkSession, data_dir: str, owner_id: int | None = None
) -> DataFrame:
    """Compare each owner's monthly clicks month over month and year over year."""
    return owners.owner_monthly_growth(
        open_tables(spark, data_dir).read_only("time_counts", owner_id=owner_id)
    )


def owner_country_shares(
    spark: SparkSession, data_dir: str, owner_id: int | None = None
) -> DataFrame:
    """Return each owner's share of clicks by country and its lift over the site-wide share."""
    tables = open_tables(spark, data_dir)
    shares = owners.owner_country_shares(
        tables.read("dimension_counts"), tables.read("dict_country")
    )
    # Filter last because site-wide shares need all rows; Spark pushes the predicate down to the owner-side scan.
    return shares if owner_id is None else shares.filter(shares["owner_id"] == owner_id)


def site_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-wide clicks and active links per day."""
    return site.site_daily_series(read(spark, data_dir, "time_counts"))


def site_dimension_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank browsers, operating systems, countries and referrers by site-wide clicks."""
    tables = open_tables(spark, data_dir)
    return site.site_dimension_shares(
        tables.read("dimension_counts"), tables.dictionary()
    )


def top_links_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked links for every stored day, month and year."""
    return site.top_links_by_period(read(spark, data_dir, "time_counts"))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate referrer traffic by host, ignoring the scheme, port and 'www.' prefix."""
    tables = open_tables(spark, data_dir)
    return site.referrer_hosts(
        tables.read("dimension_counts"), tables.read("dict_referrer")
    )


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank links by clicks, with their cumulative share of site traffic."""
    return site.traffic_concentration(read(spark, data_dir, "time_counts"))


def referrer_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links into connected components based on the niche referrers they depend on."""
    return link_groups.group_links_by_referrer(
        read(spark, data_dir, "dimension_counts")
    )


def link_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link activity by monthly cohort and age, to help choose retention periods."""
    return raw.link_cohorts(read_valid_history(spark, data_dir))


def late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per month that arrived too late for the daily counters, to help choose the admission period."""
    return raw.late_clicks(
        read_valid_history(spark, data_dir), read(spark, data_dir, "click_arrivals")
    )


def dimension_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate clicks by browser, OS and country, which is not possible from the per-dimension counters."""
    return raw.dimension_crosstab(read_valid_history(spark, data_dir))


def net_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly clicks per link, with and without rapid repeat clicks by the same visitor."""
    return raw.net_clicks(read_valid_history(spark, data_dir))


def profile_raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the click history's text columns for data quality and values that will be truncated."""
    return raw.profile_raw_clicks(read(spark, data_dir, "click_history"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings that normalize to the same dictionary value."""
    return raw.spelling_variants(read(spark, data_dir, "click_history"))


def compaction_ratio(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return each link's ratio of raw rows to the counter rows a backfill would produce."""
    return raw.compaction_ratio(read_valid_history(spark, data_dir), run_at.date())


def audit_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months and years whose stored count is less than the sum of their days or months."""
    return audits.audit_time_counts(read(spark, data_dir, "time_counts"))


def audit_dimension_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each link's dimension counters with its all-time total."""
    tables = open_tables(spark, data_dir)
    return audits.audit_dimension_totals(
        tables.read("time_counts"), tables.read("dimension_counts")
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily counters with the processed raw clicks that are still retained."""
    tables = open_tables(spark, data_dir)
    archive = tables.read("click_archive")
    queue = tables.read("click_queue")
    return audits.reconcile_archive(
        archive, queue, checkpoint(tables), tables.read("time_counts")
    )


def clicks_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged run's click volume and lag, based on the retained clicks it covered."""
    tables = open_tables(spark, data_dir)
    return audits.clicks_per_run(
        tables.read("click_archive"), tables.read("click_queue"), tables.read("run_log")
    )


def click_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large gaps in the click id sequence, which suggest data loss and give bounded runs empty batches."""
    tables = open_tables(spark, data_dir)
    archived_ids, queued_ids = (
        tables.read(table).select("click_id")
        for table in ("click_archive", "click_queue")
    )
    return audits.click_id_gaps(archived_ids.union(queued_ids))
