"""DuckDB reference SQL for the time counter queries."""

from clickfold.queries.shared_sql import (
    IS_ADMITTED,
    IS_DAY_RETAINED,
    HISTORY,
    IS_RETAINED,
    MERGED_TIME_COUNTS,
    IS_MONTH_RETAINED,
    PENDING,
    STORED_TIME_COUNTS,
    time_counts_sql,
)

DAY_BUCKET = (
    "SELECT click_id, clicked_at, clicked_at::DATE AS bucket FROM click_history"
)
MONTH_BUCKET = "SELECT click_id, clicked_at, date_trunc('month', clicked_at)::DATE AS bucket FROM click_history"
YEAR_BUCKET = "SELECT click_id, clicked_at, date_trunc('year', clicked_at)::DATE AS bucket FROM click_history"
EPOCH_WEEK = """
    SELECT click_id, clicked_at, floor(epoch(clicked_at) / 604800)::BIGINT AS week,
           ['even', 'odd'][abs(week) % 2 + 1] AS slot
    FROM click_history"""

TIME_ROLLUP = f"SELECT * FROM {time_counts_sql(HISTORY)} WHERE {IS_ADMITTED}"
CLICKS_BY_DAY = (
    f"SELECT * EXCLUDE (grain) FROM {time_counts_sql(HISTORY)} WHERE grain = 1"
)
CLICKS_BY_MONTH = (
    f"SELECT * EXCLUDE (grain) FROM {time_counts_sql(HISTORY)} WHERE grain = 2"
)
CLICKS_BY_YEAR = (
    f"SELECT * EXCLUDE (grain) FROM {time_counts_sql(HISTORY)} WHERE grain = 3"
)

PENDING_TIME_DELTAS = f"SELECT * FROM {time_counts_sql(PENDING)}"
ROLLUP_DAY_TO_MONTH = f"{PENDING_TIME_DELTAS} WHERE grain = 2"
ROLLUP_MONTH_TO_YEAR = f"{PENDING_TIME_DELTAS} WHERE grain = 3"
ADMIT_RECENT_DAYS = f"{PENDING_TIME_DELTAS} WHERE grain = 1 AND {IS_ADMITTED}"

INCREMENT_MATCHED = f"""
    SELECT url_id, grain, bucket, s.owner_id, s.clicks + coalesce(n.clicks, 0) AS clicks, coalesce(n.clicks, 0) AS added
    FROM {STORED_TIME_COUNTS} s LEFT JOIN {time_counts_sql(PENDING)} n USING (url_id, grain, bucket)"""

INSERT_UNMATCHED = f"""
    SELECT *, 0::BIGINT AS added FROM time_counts
    UNION ALL BY NAME
    SELECT *, clicks AS added FROM {time_counts_sql(PENDING)} ANTI JOIN time_counts USING (url_id, grain, bucket)"""

MERGE_DAILY = f"SELECT * EXCLUDE (grain) FROM {MERGED_TIME_COUNTS} WHERE grain = 1"
MERGE_MONTHLY = f"SELECT * EXCLUDE (grain) FROM {MERGED_TIME_COUNTS} WHERE grain = 2"
MERGE_YEARLY = f"SELECT * EXCLUDE (grain) FROM {MERGED_TIME_COUNTS} WHERE grain = 3"
MERGE_MONTHLY_YEARLY = f"SELECT * FROM {MERGED_TIME_COUNTS} WHERE grain > 1"

EXPIRE_DAILY = f"SELECT * FROM time_counts WHERE {IS_DAY_RETAINED}"
EXPIRE_MONTHLY = f"SELECT * FROM time_counts WHERE {IS_MONTH_RETAINED}"
EXPIRE_TIME_COUNTS = f"SELECT url_id, grain, bucket, owner_id, clicks FROM time_counts WHERE {IS_RETAINED}"
