"""DuckDB reference SQL for the dictionary and dimension counter queries."""

from clickfold.queries.shared_sql import (
    DICTIONARY,
    HISTORY,
    HISTORY_DIMENSION_COUNTS,
    DICTIONARY_INDEX,
    ORIGIN,
    PENDING,
    merged_dimension_counts_sql,
    dimension_values_sql,
)

_ALL_VALUES = dimension_values_sql("click_history")
_MERGED_DIMENSION_COUNTS = merged_dimension_counts_sql(PENDING)

REFERRER_ORIGIN = f"SELECT click_id, {ORIGIN} AS origin FROM click_history"
MATCH_KEY = (
    f"SELECT DISTINCT dimension, spelling AS value, match_key FROM {_ALL_VALUES}"
)
DISTINCT_VALUES = (
    f"SELECT dimension, value, count(*) AS clicks FROM {_ALL_VALUES} GROUP BY ALL"
)

BUILD_DICTIONARY = f"""
    SELECT dimension, value, row_number() OVER (PARTITION BY dimension ORDER BY match_key) AS value_id
    FROM (SELECT DISTINCT dimension, match_key, value FROM {_ALL_VALUES})"""
BUILD_DICTIONARIES = f"{BUILD_DICTIONARY} WHERE dimension <> 'referrer'"
BUILD_REFERRER_DICTIONARY = (
    f"SELECT value, value_id FROM ({BUILD_DICTIONARY}) WHERE dimension = 'referrer'"
)


def _new_entries_sql(reserved_ids: str) -> str:
    return f"""
        SELECT dimension,
               coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY match_key) AS value_id, value
        FROM (SELECT DISTINCT dimension, match_key, value FROM {dimension_values_sql(PENDING)})
        ANTI JOIN {DICTIONARY_INDEX} USING (dimension, match_key)
        LEFT JOIN (SELECT dimension, max(value_id) AS last_id FROM {reserved_ids} GROUP BY ALL) USING (dimension)"""


EXTEND_DICTIONARY = _new_entries_sql(
    f"(SELECT dimension, value_id FROM {DICTIONARY} UNION ALL SELECT dimension, value_id FROM dimension_counts)"
)

EXTEND_DICTIONARIES = f"""
    SELECT dimension, value, value_id AS stored_id, value_id FROM {DICTIONARY}
    UNION ALL SELECT dimension, value, NULL, value_id FROM ({_new_entries_sql(DICTIONARY)})"""

ENCODE_CLICKS = f"""
    SELECT click_id, url_id, clicked_at, browser_id, os_id, country_id, referrer_id
    FROM click_history LEFT JOIN (
        SELECT click_id, min(value_id) FILTER (dimension = 'browser') AS browser_id,
               min(value_id) FILTER (dimension = 'os') AS os_id,
               min(value_id) FILTER (dimension = 'country') AS country_id,
               min(value_id) FILTER (dimension = 'referrer') AS referrer_id
        FROM {_ALL_VALUES} JOIN {DICTIONARY_INDEX} USING (dimension, match_key) GROUP BY click_id
    ) USING (click_id)"""

ENCODE_DIMENSION = f"""
    SELECT click_id, dimension, value_id FROM {dimension_values_sql("click_queue")} JOIN {DICTIONARY_INDEX} USING (dimension, match_key)"""

CLICKS_BY_DIMENSION = (
    f"SELECT * FROM {HISTORY_DIMENSION_COUNTS} WHERE dimension <> 'referrer'"
)
CLICKS_BY_BROWSER = f"SELECT * EXCLUDE (dimension) FROM {HISTORY_DIMENSION_COUNTS} WHERE dimension = 'browser'"
CLICKS_BY_OS = f"SELECT * EXCLUDE (dimension) FROM {HISTORY_DIMENSION_COUNTS} WHERE dimension = 'os'"
CLICKS_BY_COUNTRY = f"SELECT * EXCLUDE (dimension) FROM {HISTORY_DIMENSION_COUNTS} WHERE dimension = 'country'"
CLICKS_BY_REFERRER = f"""
    SELECT url_id, value AS origin, owner_id, clicks FROM {HISTORY_DIMENSION_COUNTS} WHERE dimension = 'referrer'"""

MERGE_DIMENSION_COUNTS = (
    f"SELECT * FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension <> 'referrer'"
)
MERGE_BROWSER = f"SELECT * EXCLUDE (dimension) FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension = 'browser'"
MERGE_OS = f"SELECT * EXCLUDE (dimension) FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension = 'os'"
MERGE_COUNTRY = f"SELECT * EXCLUDE (dimension) FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension = 'country'"
MERGE_REFERRER = f"SELECT * EXCLUDE (dimension) FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension = 'referrer'"
MERGE_REFERRER_COUNTS = f"""
    SELECT url_id, value AS origin, owner_id, clicks, added FROM {_MERGED_DIMENSION_COUNTS} WHERE dimension = 'referrer'"""

MERGE_COUNTER_STORES = f"SELECT url_id, dimension, value, clicks, added AS imported FROM {merged_dimension_counts_sql(HISTORY)}"
