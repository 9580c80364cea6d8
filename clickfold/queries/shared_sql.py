"""Shared DuckDB SQL fragments. Dates are hard-coded for the default run date, 2024-03-15."""

CLICK_COLUMNS = (
    "click_id, url_id, owner_id, clicked_at, browser, os, country, referrer, visitor"
)
IS_COUNTABLE = "url_id IS NOT NULL AND owner_id IS NOT NULL AND clicked_at IS NOT NULL"
CHECKPOINT = "(SELECT coalesce(max(last_click_id), 0) FROM run_log)"
HISTORY = f"(SELECT * FROM click_history WHERE {IS_COUNTABLE})"
PENDING = (
    f"(SELECT * FROM click_queue WHERE click_id > {CHECKPOINT} AND {IS_COUNTABLE})"
)

IS_ADMITTED = "(grain <> 1 OR bucket >= DATE '2024-02-14')"
IS_DAY_RETAINED = "(grain <> 1 OR bucket >= DATE '2024-01-13')"
IS_MONTH_RETAINED = "(grain <> 2 OR bucket >= DATE '2022-02-15')"
IS_RETAINED = f"{IS_DAY_RETAINED} AND {IS_MONTH_RETAINED}"
GRAIN_NAME = "['day', 'month', 'year'][grain]"

UNTRUNCATED_ORIGIN = "regexp_extract(referrer, '^[^/]*(/[^/]*){0,2}', 0)"
ORIGIN = f"rtrim(left({UNTRUNCATED_ORIGIN}, 100), ' ')"
DICTIONARY = """(
    SELECT 'browser' AS dimension, value_id, value FROM dict_browser
    UNION ALL SELECT 'os', value_id, value FROM dict_os
    UNION ALL SELECT 'country', value_id, value FROM dict_country
    UNION ALL SELECT 'referrer', value_id, value FROM dict_referrer)"""


def match_key_sql(text: str) -> str:
    """Build a SQL expression that normalizes ``text`` to a match key, ignoring case, accents and trailing spaces."""
    return f"upper(strip_accents(rtrim({text}, ' ')))"


# The dictionary deduplicated by dimension and match key, keeping the entry with the lowest id.
DICTIONARY_INDEX = f"""(
    SELECT dimension, {match_key_sql("value")} AS match_key, min(value_id) AS value_id, arg_min(value, value_id) AS value
    FROM {DICTIONARY} WHERE value IS NOT NULL GROUP BY ALL)"""


def time_counts_sql(clicks: str) -> str:
    """Build a subquery that counts clicks per link, grain and bucket."""
    return f"""(
        SELECT url_id, grain, date_trunc({GRAIN_NAME}, clicked_at)::DATE AS bucket,
               min(owner_id) AS owner_id, count(*) AS clicks
        FROM (SELECT *, unnest([1, 2, 3]) AS grain FROM {clicks}) GROUP BY ALL)"""


def dimension_values_sql(clicks: str) -> str:
    """Build a subquery that unpivots clicks to one row per click and non-null dimension.

    Each row has the raw spelling, its match key and the canonical value (the minimum spelling for that key).
    """
    return f"""(
        SELECT *, min(rtrim(spelling, ' ')) OVER (PARTITION BY dimension, match_key) AS value
        FROM (
            SELECT *, {match_key_sql("spelling")} AS match_key
            FROM (
                SELECT click_id, url_id, owner_id, unnest(['browser', 'os', 'country', 'referrer']) AS dimension,
                       unnest([left(browser, 50), left(os, 50), left(country, 50), left({UNTRUNCATED_ORIGIN}, 100)])
                           AS spelling
                FROM {clicks})
            WHERE spelling IS NOT NULL))"""


STORED_TIME_COUNTS = """(
    SELECT url_id, grain, bucket, min(owner_id) AS owner_id, sum(clicks)::BIGINT AS clicks
    FROM time_counts GROUP BY ALL)"""

STORED_DIMENSION_COUNTS = f"""(
    SELECT url_id, dimension, rtrim(value, ' ') AS value, min(owner_id) AS owner_id, sum(clicks)::BIGINT AS clicks
    FROM dimension_counts JOIN {DICTIONARY} USING (dimension, value_id) WHERE value IS NOT NULL GROUP BY ALL)"""

HISTORY_DIMENSION_COUNTS = f"""(
    SELECT url_id, dimension, value, min(owner_id) AS owner_id, count(*) AS clicks
    FROM {dimension_values_sql(HISTORY)} GROUP BY ALL)"""

_MERGED_COLUMNS = """coalesce(s.owner_id, n.owner_id) AS owner_id,
    coalesce(s.clicks, 0) + coalesce(n.clicks, 0) AS clicks, coalesce(n.clicks, 0) AS added"""

MERGED_TIME_COUNTS = f"""(
    SELECT url_id, grain, bucket, {_MERGED_COLUMNS}
    FROM {STORED_TIME_COUNTS} s FULL JOIN {time_counts_sql(PENDING)} n USING (url_id, grain, bucket)
    WHERE s.clicks IS NOT NULL OR {IS_ADMITTED})"""


def merged_dimension_counts_sql(clicks: str) -> str:
    """Build a subquery that merges ``clicks`` into the stored dimension counters, keyed by value."""
    return f"""(
        SELECT url_id, dimension, value, {_MERGED_COLUMNS}
        FROM {STORED_DIMENSION_COUNTS} s FULL JOIN (
            SELECT url_id, dimension, coalesce(rtrim(i.value, ' '), v.value) AS value,
                   min(owner_id) AS owner_id, count(*) AS clicks
            FROM {dimension_values_sql(clicks)} v LEFT JOIN {DICTIONARY_INDEX} i USING (dimension, match_key) GROUP BY ALL
        ) n USING (url_id, dimension, value))"""
