"""DuckDB reference SQL for the housekeeping queries."""

from clickfold.queries.shared_sql import (
    CHECKPOINT,
    CLICK_COLUMNS,
    IS_COUNTABLE,
    DICTIONARY,
    GRAIN_NAME,
    STORED_TIME_COUNTS,
    time_counts_sql,
)

_FIRST_ID = "(SELECT coalesce(min(click_id), 1) FROM click_queue)"
_LAST_ID = "(SELECT coalesce(max(click_id), 0) FROM click_queue)"
_NEXT_CHECKPOINT = f"greatest({CHECKPOINT}, least({CHECKPOINT} + 200000, {_LAST_ID}))"


def _id_range_summary_sql(lo: str, hi: str) -> str:
    return f"""
        SELECT {lo} AS lo, {hi} AS hi,
               (SELECT count(*) FROM click_queue WHERE click_id BETWEEN {lo} AND {hi}) AS raw_rows"""


CONFORM_CLICKS = """
    SELECT * REPLACE (left(browser, 50) AS browser, left(os, 50) AS os, left(country, 50) AS country),
           coalesce(length(browser) > 50 OR length(os) > 50 OR length(country) > 50, false) AS truncated
    FROM click_queue"""

BATCH_BOUNDS = _id_range_summary_sql(f"{CHECKPOINT} + 1", _NEXT_CHECKPOINT)
PURGE_BOUNDS = _id_range_summary_sql(
    _FIRST_ID, f"least({_FIRST_ID} + 200000, {_LAST_ID}, {_NEXT_CHECKPOINT})"
)

PLAN_BATCHES = f"""
    SELECT batch_no, {CHECKPOINT} + 200000 * (batch_no - 1) + 1 AS lo,
           least({CHECKPOINT} + 200000 * batch_no, {_LAST_ID}) AS hi,
           count(*) AS raw_rows, count(*) FILTER ({IS_COUNTABLE}) AS countable,
           min(clicked_at) AS first_click, max(clicked_at) AS last_click
    FROM (
        SELECT *, (click_id - {CHECKPOINT} + 199999) // 200000 AS batch_no
        FROM click_queue WHERE click_id > {CHECKPOINT})
    GROUP BY batch_no"""

SCAN_CLICK_RANGE = f"""
    SELECT *, CASE WHEN url_id IS NULL THEN 'no_link' WHEN owner_id IS NULL THEN 'no_owner'
                   WHEN clicked_at IS NULL THEN 'no_time' END AS defect
    FROM click_queue WHERE click_id > {CHECKPOINT}"""

SCAN_CLICK_SNAPSHOT = (
    "SELECT *, max(click_id) OVER () AS snapshot_id FROM click_history"
)

RECORD_RUN = f"""
    SELECT * FROM run_log WHERE run_at >= TIMESTAMP '2024-02-14 00:00:00'
    UNION ALL
    SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM run_log), greatest({CHECKPOINT}, {_LAST_ID}),
           TIMESTAMP '2024-03-15 12:00:00', 0::SMALLINT"""

ROTATE_ARCHIVE = "SELECT * FROM click_archive WHERE archive_week >= 2827"

ARCHIVE_WEEKLY = f"""
    {ROTATE_ARCHIVE}
    UNION ALL
    SELECT *, 2828, 'even' FROM click_queue
    WHERE click_id <= {CHECKPOINT} AND click_id NOT IN (SELECT click_id FROM click_archive WHERE archive_week = 2828)"""

ARCHIVE_SAFETY_COPY = f"SELECT * FROM click_queue WHERE click_id <= {CHECKPOINT}"
PURGE_RAW_PROCESSED = f"SELECT * FROM click_queue WHERE click_id > {CHECKPOINT}"
PURGE_RAW_BOUNDED = f"SELECT * FROM click_queue WHERE click_id > least({CHECKPOINT}, {_FIRST_ID} + 200000)"

RESTORE_RAW_CLICKS = f"""
    SELECT {CLICK_COLUMNS}, found_in
    FROM (
        SELECT {CLICK_COLUMNS}, 'queue' AS found_in, NULL AS archive_week FROM click_queue
        UNION ALL SELECT {CLICK_COLUMNS}, 'archive', archive_week FROM click_archive)
    QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY archive_week DESC NULLS FIRST) = 1"""

COMPACT_TABLE = "SELECT * FROM click_queue"
CLUSTER_TABLE = "SELECT * FROM click_queue"

CLUSTER_COUNTERS = """
    SELECT owner_id, url_id, grain, bucket, dimension, value_id, clicks
    FROM (SELECT * FROM time_counts UNION ALL BY NAME SELECT * FROM dimension_counts)"""

REPAIR_REPEATED_KEYS = f"""
    SELECT url_id, counter, item, min(owner_id) AS owner_id, sum(clicks)::BIGINT AS clicks, count(*) AS source_rows
    FROM (
        SELECT url_id, {GRAIN_NAME} AS counter, bucket::VARCHAR AS item, owner_id, clicks FROM time_counts
        UNION ALL SELECT url_id, dimension, value_id::VARCHAR, owner_id, clicks FROM dimension_counts)
    GROUP BY ALL"""


def _repaired_periods_sql(grain: int, period: str, finer_grain_table: str) -> str:
    return f"""
        SELECT url_id, {grain} AS grain, bucket, coalesce(s.owner_id, f.owner_id) AS owner_id,
               greatest(s.clicks, f.clicks) AS clicks, greatest(s.clicks, f.clicks) - coalesce(s.clicks, 0) AS raised
        FROM (SELECT * FROM {STORED_TIME_COUNTS} WHERE grain = {grain}) s FULL JOIN (
            SELECT url_id, date_trunc('{period}', bucket)::DATE AS bucket,
                   min(owner_id) AS owner_id, sum(clicks)::BIGINT AS clicks
            FROM {finer_grain_table} GROUP BY ALL
        ) f USING (url_id, bucket)"""


RAISE_SHORT_PERIODS = f"""
    WITH days AS (SELECT * FROM time_counts WHERE grain = 1), months AS ({_repaired_periods_sql(2, "month", "days")})
    SELECT * FROM (SELECT * FROM months UNION ALL {_repaired_periods_sql(3, "year", "months")}) WHERE raised > 0"""

VACUUM_DICTIONARIES = f"""
    SELECT dimension, value_id, value,
           CASE WHEN d.value_id IS NULL THEN 'orphan' WHEN c.value_id IS NULL THEN 'unused' ELSE 'used' END AS status,
           count(DISTINCT url_id) AS links, coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM {DICTIONARY} d FULL JOIN dimension_counts c USING (dimension, value_id) GROUP BY ALL"""

REASSIGN_OWNERS = """
    SELECT url_id, c.owner_id AS old_owner_id, l.owner_id, count(grain) AS time_rows,
           count(dimension) AS dimension_rows, sum(if(grain = 3, clicks, 0))::BIGINT AS year_clicks
    FROM (SELECT * FROM time_counts UNION ALL BY NAME SELECT * FROM dimension_counts) c
    JOIN short_links l USING (url_id)
    WHERE c.owner_id <> l.owner_id GROUP BY ALL"""

DROP_DELETED_LINKS = """
    SELECT url_id, count(*) FILTER (source = 1) AS time_rows, count(*) FILTER (source = 2) AS dimension_rows,
           count(*) FILTER (source = 3) AS queue_rows, count(*) FILTER (source = 4) AS archive_rows
    FROM (
        SELECT url_id, 1 AS source FROM time_counts UNION ALL SELECT url_id, 2 FROM dimension_counts
        UNION ALL SELECT url_id, 3 FROM click_queue UNION ALL SELECT url_id, 4 FROM click_archive)
    ANTI JOIN short_links USING (url_id)
    WHERE url_id IS NOT NULL GROUP BY url_id"""

_LATEST_WEEK = f"""(
    SELECT DISTINCT * FROM click_archive
    WHERE archive_week = (SELECT max(archive_week) FROM click_archive) AND {IS_COUNTABLE})"""

RETRACT_ARCHIVED_WEEK = f"""
    SELECT url_id, grain, bucket, s.owner_id,
           s.clicks - coalesce(w.clicks, 0) AS clicks, coalesce(w.clicks, 0) AS removed
    FROM {STORED_TIME_COUNTS} s LEFT JOIN {time_counts_sql(_LATEST_WEEK)} w USING (url_id, grain, bucket)
    WHERE s.clicks > coalesce(w.clicks, 0)"""
