"""DuckDB reference SQL for the end-to-end jobs."""

from clickfold.queries.shared_sql import (
    IS_ADMITTED,
    CHECKPOINT,
    IS_COUNTABLE,
    GRAIN_NAME,
    HISTORY,
    HISTORY_DIMENSION_COUNTS,
    DICTIONARY_INDEX,
    IS_RETAINED,
    MERGED_TIME_COUNTS,
    PENDING,
    merged_dimension_counts_sql,
    time_counts_sql,
    dimension_values_sql,
)


def _counter_listing_sql(
    time_counts: str, time_filter: str, dimension_counts: str
) -> str:
    return f"""
        SELECT url_id, {GRAIN_NAME} AS counter, bucket::VARCHAR AS item, owner_id, clicks
        FROM {time_counts} WHERE {time_filter}
        UNION ALL SELECT url_id, dimension, value, owner_id, clicks FROM {dimension_counts}"""


MIGRATE_RAW_CLICKS = """
    SELECT * REPLACE (left(browser, 50) AS browser, left(os, 50) AS os, left(country, 50) AS country),
           coalesce(length(browser) > 50 OR length(os) > 50 OR length(country) > 50, false) AS truncated
    FROM click_history"""

BACKFILL = _counter_listing_sql(
    time_counts_sql(HISTORY), IS_ADMITTED, HISTORY_DIMENSION_COUNTS
)
COMPACT_INCREMENTAL = _counter_listing_sql(
    MERGED_TIME_COUNTS, IS_RETAINED, merged_dimension_counts_sql(PENDING)
)
COMPACT_MANUAL = _counter_listing_sql(
    MERGED_TIME_COUNTS, "true", merged_dimension_counts_sql(PENDING)
)

COMPACT_BOUNDED_RUN = f"""
    SELECT click_id,
           CASE WHEN click_id <= {CHECKPOINT} THEN 'earlier' WHEN click_id > hi THEN 'waiting'
                WHEN {IS_COUNTABLE} THEN 'counted' ELSE 'quarantined' END AS outcome,
           if(click_id <= least(hi, lo + 200000), 'archive', 'queue') AS found_in, hi AS new_checkpoint
    FROM (
        SELECT *, min(click_id) OVER () AS lo,
               greatest({CHECKPOINT}, least({CHECKPOINT} + 200000, max(click_id) OVER ())) AS hi
        FROM click_queue)"""

COMPACT_CATCH_UP = f"""
    SELECT url_id, counter, count(DISTINCT entry) AS entries, sum(clicks)::BIGINT AS clicks
    FROM (
        SELECT url_id, {GRAIN_NAME} AS counter, bucket::VARCHAR AS entry, clicks FROM {MERGED_TIME_COUNTS} WHERE {IS_RETAINED}
        UNION ALL SELECT url_id, dimension, value_id::VARCHAR, clicks FROM dimension_counts
        UNION ALL SELECT url_id, dimension, coalesce(value_id::VARCHAR, 'new ' || match_key), 1
        FROM {dimension_values_sql(PENDING)} LEFT JOIN {DICTIONARY_INDEX} USING (dimension, match_key))
    GROUP BY ALL"""

COMPACT_IN_INCREMENTS = COMPACT_CATCH_UP

_NOT_ARCHIVED = (
    "click_id NOT IN (SELECT click_id FROM click_archive WHERE archive_week = 2828)"
)

COMPACT_RESTART = f"""
    SELECT url_id, sum(if(counter = 'year', clicks, 0))::BIGINT AS year_clicks,
           sum(if(counter = 'browser', clicks, 0))::BIGINT AS browser_clicks,
           sum(if(counter = 'os', clicks, 0))::BIGINT AS os_clicks,
           sum(if(counter = 'country', clicks, 0))::BIGINT AS country_clicks,
           sum(if(counter = 'referrer', clicks, 0))::BIGINT AS referrer_clicks,
           count(*) FILTER (counter = 'queue') AS archived
    FROM (
        SELECT url_id, {GRAIN_NAME} AS counter, clicks FROM time_counts
        UNION ALL SELECT url_id, dimension, clicks FROM dimension_counts
        UNION ALL SELECT url_id, 'year', 1 FROM {PENDING}
        UNION ALL SELECT url_id, dimension, 1 FROM {dimension_values_sql(PENDING)}
        UNION ALL SELECT url_id, if({_NOT_ARCHIVED}, 'queue', 'archive'), 1 FROM click_queue WHERE url_id IS NOT NULL)
    GROUP BY url_id"""

# A period's row is inserted by the first run that has clicks for it within the late-data cutoff. The cutoff only
# advances, so a day rejected by its first run is never inserted. Likewise, rows that expire in an earlier run
# are also outside the final run's retention window.
BACKFILL_THEN_COMPACT = f"""
    WITH staged AS (
        SELECT *, CASE WHEN (click_id - lo)::HUGEINT * 100 <= (hi - lo)::HUGEINT * 90 THEN DATE '2024-02-03'
                       WHEN (click_id - lo)::HUGEINT * 100 <= (hi - lo)::HUGEINT * 95 THEN DATE '2024-02-25'
                       ELSE DATE '2024-03-15' END AS run_date,
               unnest([1, 2, 3]) AS grain
        FROM (SELECT *, min(click_id) OVER () AS lo, max(click_id) OVER () AS hi FROM click_history)
        WHERE {IS_COUNTABLE}
    ), per_run AS (
        SELECT url_id, grain, date_trunc({GRAIN_NAME}, clicked_at)::DATE AS bucket, run_date,
               min(owner_id) AS owner_id, count(*) AS clicks
        FROM staged GROUP BY ALL)
    SELECT url_id, grain, bucket, arg_min(owner_id, run_date) AS owner_id, sum(clicks)::BIGINT AS clicks
    FROM per_run WHERE {IS_RETAINED}
    GROUP BY url_id, grain, bucket HAVING grain <> 1 OR bucket >= min(run_date) - 30"""

RELEASE_QUARANTINE = f"""
    WITH released AS (
        SELECT url_id, l.owner_id, count(*) AS released FROM click_queue q JOIN short_links l USING (url_id)
        WHERE click_id > {CHECKPOINT} AND q.owner_id IS NULL AND clicked_at IS NOT NULL AND l.owner_id IS NOT NULL
        GROUP BY ALL),
    counted AS (SELECT url_id, clicks FROM time_counts WHERE grain = 3 UNION ALL SELECT url_id, 1 FROM {PENDING})
    SELECT url_id, owner_id, released, (released + coalesce(sum(clicks), 0))::BIGINT AS total_clicks
    FROM released LEFT JOIN counted USING (url_id) GROUP BY url_id, owner_id, released"""

# File sizes cannot be computed in SQL, so this covers only the row count columns of reclaim_space.
RECLAIMED_ROWS = f"""
    SELECT table_name, live_rows, live_rows AS disk_rows
    FROM (
        SELECT 'click_queue' AS table_name, 0::BIGINT AS live_rows
        UNION ALL SELECT 'click_archive', count(*) + (SELECT count(*) FROM click_queue WHERE {_NOT_ARCHIVED})
        FROM click_archive WHERE archive_week >= 2827
        UNION ALL SELECT 'run_log', count(*) + 1 FROM run_log WHERE run_at >= DATE '2024-02-14'
        UNION ALL SELECT 'time_counts', count(*) FROM {MERGED_TIME_COUNTS} WHERE {IS_RETAINED})"""

# Post-run dimension counters, grouped by id so that two ids with the same value are not merged.
_MERGED_IDS = f"""(
    SELECT url_id, dimension, min(item) AS item, coalesce(min(owner_id) FILTER (stored), min(owner_id)) AS owner_id,
           (sum(clicks) FILTER (stored))::BIGINT AS old_clicks, sum(clicks)::BIGINT AS clicks
    FROM (
        SELECT url_id, dimension, value_id::VARCHAR AS entry, NULL AS item, owner_id, clicks, true AS stored
        FROM dimension_counts
        UNION ALL SELECT url_id, dimension, coalesce(value_id::VARCHAR, 'new ' || match_key),
                         coalesce(rtrim(i.value, ' '), v.value), owner_id, 1, false
        FROM {dimension_values_sql(PENDING)} v LEFT JOIN {DICTIONARY_INDEX} i USING (dimension, match_key))
    GROUP BY url_id, dimension, entry)"""

LOOKUP_LIVE_COUNTERS = f"""
    WITH entries AS (
        SELECT url_id, {GRAIN_NAME} AS counter, owner_id, clicks FROM {MERGED_TIME_COUNTS} WHERE {IS_RETAINED}
        UNION ALL SELECT url_id, dimension, owner_id, clicks FROM {_MERGED_IDS})
    SELECT lookup, url_id, counter, count(*) AS entries, sum(clicks)::BIGINT AS clicks
    FROM (
        SELECT 'link' AS lookup, * FROM entries
        WHERE url_id = (SELECT url_id FROM {PENDING} GROUP BY url_id ORDER BY count(*) DESC, url_id LIMIT 1)
        UNION ALL SELECT 'owner', * FROM entries
        WHERE owner_id = (
            SELECT owner_id FROM {PENDING} GROUP BY owner_id ORDER BY count(DISTINCT url_id) DESC, owner_id LIMIT 1))
    GROUP BY ALL"""

EXPORT_COUNTER_CHANGES = f"""
    SELECT url_id, counter, item,
           CASE WHEN old_clicks IS NULL THEN 'insert' WHEN new_clicks IS NULL THEN 'delete' ELSE 'update' END AS action,
           owner_id, old_clicks, new_clicks
    FROM (
        SELECT url_id, {GRAIN_NAME} AS counter, bucket::VARCHAR AS item, owner_id,
               nullif(clicks - added, 0) AS old_clicks, if({IS_RETAINED}, clicks, NULL) AS new_clicks
        FROM {MERGED_TIME_COUNTS}
        UNION ALL SELECT * FROM {_MERGED_IDS})
    WHERE old_clicks IS DISTINCT FROM new_clicks"""
