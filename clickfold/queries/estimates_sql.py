"""DuckDB SQL for the exact baselines used to evaluate the sketches, the sample and the models."""

from clickfold.queries.shared_sql import GRAIN_NAME, HISTORY, ORIGIN, STORED_TIME_COUNTS


def _sum_daily_clicks_sql(start_date: str, end_date: str) -> str:
    return f"sum(if(grain = 1 AND bucket BETWEEN DATE '{start_date}' AND DATE '{end_date}', clicks, 0))::BIGINT"


EXACT_UNIQUE_VISITORS = f"""
    SELECT url_id, grain, date_trunc({GRAIN_NAME}, clicked_at)::DATE AS bucket,
           count(*) AS clicks, count(DISTINCT visitor) AS exact
    FROM (SELECT *, unnest([2, 3]) AS grain FROM {HISTORY}) WHERE visitor IS NOT NULL GROUP BY ALL"""

EXACT_ACTIVE_LINKS = f"""
    WITH days AS (SELECT clicked_at::DATE AS day, url_id, count(*) AS clicks FROM {HISTORY} GROUP BY ALL)
    SELECT bucket, sum(clicks)::BIGINT AS clicks, count(DISTINCT url_id) AS exact
    FROM (SELECT DISTINCT day AS bucket FROM days) JOIN days ON day BETWEEN bucket - 29 AND bucket GROUP BY ALL"""

EXACT_ORIGIN_CLICKS = f"""
    SELECT lower(strip_accents({ORIGIN})) AS origin, count(*) AS clicks
    FROM click_history WHERE referrer IS NOT NULL GROUP BY ALL"""

SORTED_LINK_CLICKS = f"""
    SELECT grain, bucket, count(*) AS links, list(clicks ORDER BY clicks) AS counts
    FROM {STORED_TIME_COUNTS} GROUP BY ALL"""

CLICK_POSITIONS = f"""
    SELECT *, count(*) OVER (PARTITION BY url_id) AS link_clicks,
           row_number() OVER (PARTITION BY url_id ORDER BY click_id) AS position
    FROM {HISTORY}"""

FORECAST_OUTCOMES = f"""
    SELECT url_id, {_sum_daily_clicks_sql("2024-02-16", "2024-02-22")} AS last_week,
           {_sum_daily_clicks_sql("2024-02-23", "2024-02-29")} AS actual
    FROM time_counts GROUP BY url_id HAVING {_sum_daily_clicks_sql("2024-01-26", "2024-02-22")} > 0"""

DORMANCY_OUTCOMES = f"""
    SELECT url_id, {_sum_daily_clicks_sql("2024-01-19", "2024-02-15")} AS recent_clicks,
           {_sum_daily_clicks_sql("2024-02-16", "2024-02-29")} = 0 AS dormant
    FROM time_counts GROUP BY url_id HAVING recent_clicks > 0"""

OS_CLICKS = """
    SELECT url_id, value_id, sum(clicks)::BIGINT AS clicks FROM dimension_counts WHERE dimension = 'os' GROUP BY ALL"""
