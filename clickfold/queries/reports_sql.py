"""DuckDB SQL equivalents of the reports and audits."""

from clickfold.queries.shared_sql import (
    IS_ADMITTED,
    CHECKPOINT,
    IS_COUNTABLE,
    DICTIONARY,
    HISTORY,
    HISTORY_DIMENSION_COUNTS,
    PENDING,
    STORED_TIME_COUNTS,
    UNTRUNCATED_ORIGIN,
    match_key_sql,
    time_counts_sql,
    dimension_values_sql,
)

_COUNTED_LINKS = (
    "(SELECT url_id FROM time_counts UNION SELECT url_id FROM dimension_counts)"
)
_LINK_TOTALS = "(SELECT url_id, sum(clicks)::BIGINT AS total FROM time_counts WHERE grain = 3 GROUP BY url_id)"
_LINK_VALUES = "(SELECT url_id, dimension, value_id, sum(clicks)::BIGINT AS clicks FROM dimension_counts GROUP BY ALL)"
_FINER_GRAIN_TOTALS = """(
    SELECT url_id, grain + 1 AS grain, date_trunc(if(grain = 1, 'month', 'year'), bucket)::DATE AS bucket,
           sum(clicks)::BIGINT AS finer_clicks
    FROM time_counts WHERE grain < 3 GROUP BY ALL)"""

LINK_STATS_PAGE = f"""
    WITH leaders AS (
        SELECT url_id, dimension, value FROM {_LINK_VALUES} JOIN {DICTIONARY} USING (dimension, value_id)
        WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url_id, dimension ORDER BY clicks DESC, value_id) = 1)
    SELECT url_id, coalesce(total, 0) AS total_clicks, coalesce(clicks, 0) AS month_clicks,
           min(value) FILTER (dimension = 'browser') AS top_browser, min(value) FILTER (dimension = 'os') AS top_os,
           min(value) FILTER (dimension = 'country') AS top_country,
           min(value) FILTER (dimension = 'referrer') AS top_referrer
    FROM {_COUNTED_LINKS} LEFT JOIN {_LINK_TOTALS} USING (url_id) LEFT JOIN leaders USING (url_id)
    LEFT JOIN (SELECT * FROM {STORED_TIME_COUNTS} WHERE grain = 2 AND bucket = DATE '2024-02-01') USING (url_id)
    GROUP BY ALL"""

LIVE_LINK_TOTALS = f"""
    SELECT url_id, sum(stored)::BIGINT AS stored_clicks, sum(pending)::BIGINT AS pending_clicks,
           sum(stored + pending)::BIGINT AS total_clicks,
           sum(if(bucket BETWEEN DATE '2024-02-15' AND DATE '2024-03-15', daily, 0))::BIGINT AS recent_clicks
    FROM (
        SELECT url_id, bucket, if(grain = 3, clicks, 0) AS stored, 0 AS pending, if(grain = 1, clicks, 0) AS daily
        FROM time_counts
        UNION ALL SELECT url_id, clicked_at::DATE, 0, 1, 1 FROM {PENDING})
    GROUP BY url_id"""

LINK_DAILY_CHART = f"""
    WITH days AS (
        SELECT * FROM {STORED_TIME_COUNTS} WHERE grain = 1 AND bucket BETWEEN DATE '2024-01-31' AND DATE '2024-02-29')
    SELECT url_id, bucket, coalesce(days.clicks, 0) AS clicks,
           (sum(coalesce(days.clicks, 0)) OVER (PARTITION BY url_id ORDER BY bucket))::BIGINT AS running_clicks
    FROM (SELECT url_id, DATE '2024-01-31' + unnest(range(30))::INT AS bucket FROM (SELECT DISTINCT url_id FROM days))
    LEFT JOIN days USING (url_id, bucket)"""

LINK_TIMELINE = f"""
    SELECT url_id, grain, bucket, s.clicks - coalesce(finer_clicks, 0) AS clicks
    FROM {STORED_TIME_COUNTS} s LEFT JOIN {_FINER_GRAIN_TOTALS} USING (url_id, grain, bucket)
    WHERE s.clicks > coalesce(finer_clicks, 0)"""

TRENDING_LINKS = """
    SELECT *, recent - earlier AS gain, recent / nullif(earlier, 0) AS ratio,
           row_number() OVER (ORDER BY recent - earlier DESC, url_id) AS place
    FROM (
        SELECT url_id, sum(if(bucket >= DATE '2024-01-30', clicks, 0))::BIGINT AS recent,
               sum(if(bucket < DATE '2024-01-30', clicks, 0))::BIGINT AS earlier
        FROM time_counts WHERE grain = 1 AND bucket BETWEEN DATE '2023-12-30' AND DATE '2024-02-29' GROUP BY url_id)"""

LINK_TOP_REFERRERS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY url_id ORDER BY clicks DESC, value_id) AS n,
               sum(clicks) OVER (PARTITION BY url_id) AS total
        FROM {_LINK_VALUES} LEFT JOIN dict_referrer USING (value_id) WHERE dimension = 'referrer')
    SELECT url_id, least(n, 6)::INT AS place, if(n <= 5, value_id, NULL) AS value_id,
           if(n <= 5, value, NULL) AS origin, sum(clicks)::BIGINT AS clicks, sum(clicks) / min(total) AS share
    FROM ranked GROUP BY ALL"""

OWNER_DASHBOARD = f"""
    SELECT owner_id, count(*) AS links, count(*) - count(total) AS unclicked,
           count(*) FILTER (expires_at <= TIMESTAMP '2024-03-15 12:00:00') AS expired,
           coalesce(sum(total), 0)::BIGINT AS total_clicks, coalesce(sum(recent), 0)::BIGINT AS recent_clicks,
           first(url_id ORDER BY total DESC, url_id) FILTER (total IS NOT NULL) AS best_url_id
    FROM short_links LEFT JOIN {_LINK_TOTALS} USING (url_id) LEFT JOIN (
        SELECT url_id, sum(clicks) AS recent FROM time_counts
        WHERE grain = 1 AND bucket BETWEEN DATE '2024-01-31' AND DATE '2024-02-29' GROUP BY url_id
    ) USING (url_id)
    WHERE owner_id IS NOT NULL GROUP BY owner_id"""

OWNER_MONTHLY_GROWTH = """
    WITH months AS (
        SELECT owner_id, bucket, sum(clicks)::BIGINT AS clicks, count(DISTINCT url_id) AS links
        FROM time_counts WHERE grain = 2 GROUP BY ALL)
    SELECT m.*, coalesce(p.clicks, 0) AS previous_month, coalesce(y.clicks, 0) AS previous_year,
           m.clicks / y.clicks AS yearly_ratio
    FROM months m
    LEFT JOIN months p ON p.owner_id = m.owner_id AND p.bucket = m.bucket - INTERVAL 1 MONTH
    LEFT JOIN months y ON y.owner_id = m.owner_id AND y.bucket = m.bucket - INTERVAL 12 MONTH"""

OWNER_COUNTRY_SHARES = """
    SELECT owner_id, value_id, value AS country, clicks, clicks / sum(clicks) OVER (PARTITION BY owner_id) AS share,
           share / (sum(clicks) OVER (PARTITION BY value_id) / sum(clicks) OVER ()) AS lift
    FROM (
        SELECT owner_id, value_id, sum(clicks)::BIGINT AS clicks
        FROM dimension_counts WHERE dimension = 'country' GROUP BY ALL)
    LEFT JOIN dict_country USING (value_id)"""

SITE_DAILY_SERIES = """
    WITH days AS (SELECT * FROM time_counts WHERE grain = 1)
    SELECT *, avg(clicks) OVER (ORDER BY bucket ROWS 6 PRECEDING) AS week_mean
    FROM (
        SELECT bucket, coalesce(sum(clicks), 0)::BIGINT AS clicks, count(DISTINCT url_id) AS links
        FROM (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 DAY))::DATE AS bucket FROM days)
        LEFT JOIN days USING (bucket) GROUP BY bucket)"""

SITE_DIMENSION_SHARES = f"""
    SELECT dimension, value_id, value, clicks, links, clicks / sum(clicks) OVER (PARTITION BY dimension) AS share,
           row_number() OVER (PARTITION BY dimension ORDER BY clicks DESC, value_id) AS place
    FROM (
        SELECT dimension, value_id, sum(clicks)::BIGINT AS clicks, count(DISTINCT url_id) AS links
        FROM dimension_counts GROUP BY ALL)
    LEFT JOIN {DICTIONARY} USING (dimension, value_id)"""

TOP_LINKS_BY_PERIOD = f"""
    SELECT grain, bucket, (row_number() OVER (PARTITION BY grain, bucket ORDER BY clicks DESC, url_id))::INT AS place,
           url_id, owner_id, clicks, clicks / sum(clicks) OVER (PARTITION BY grain, bucket) AS share
    FROM {STORED_TIME_COUNTS} QUALIFY place <= 10"""

REFERRER_HOSTS = r"""
    SELECT regexp_replace(
               regexp_split_to_array(regexp_replace(trim(lower(value), ' '), '^[a-z]+://', ''), '[/:?#]')[1],
               '^www\.', '') AS host,
           count(DISTINCT value_id) AS origins, count(DISTINCT url_id) AS links, sum(clicks)::BIGINT AS clicks
    FROM dimension_counts JOIN dict_referrer USING (value_id) WHERE dimension = 'referrer' GROUP BY ALL"""

TRAFFIC_CONCENTRATION = f"""
    SELECT url_id, total AS clicks, row_number() OVER ranking AS place,
           sum(total) OVER ranking / sum(total) OVER () AS running_share
    FROM {_LINK_TOTALS} WINDOW ranking AS (ORDER BY total DESC, url_id)"""

REFERRER_LINK_GROUPS = f"""
    WITH RECURSIVE referrers AS (
        SELECT * FROM {_LINK_VALUES} WHERE dimension = 'referrer'
    ), ties AS (
        SELECT * FROM (SELECT * FROM referrers QUALIFY clicks * 10 >= sum(clicks) OVER (PARTITION BY url_id))
        QUALIFY count(*) OVER (PARTITION BY value_id) <= 20
    ), reached(url_id, origin) AS (
        SELECT url_id, url_id FROM referrers
        UNION
        SELECT b.url_id, origin FROM reached JOIN ties a USING (url_id) JOIN ties b USING (value_id)
        WHERE origin < b.url_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT url_id, min(origin) AS group_id FROM reached GROUP BY url_id)"""

LINK_COHORTS = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(clicked_at) OVER (PARTITION BY url_id))::DATE AS cohort FROM {HISTORY})
    SELECT cohort, date_diff('month', cohort, clicked_at)::INT AS age_months, count(DISTINCT url_id) AS links,
           count(*) AS clicks, count(DISTINCT url_id) / min(members) AS active_share
    FROM dated JOIN (SELECT cohort, count(DISTINCT url_id) AS members FROM dated GROUP BY cohort) USING (cohort)
    GROUP BY ALL"""

LATE_CLICKS = f"""
    SELECT date_trunc('month', arrival)::DATE AS bucket, count(*) AS clicks,
           count(*) FILTER (arrival - day > 30) AS past_admission,
           count(*) FILTER (arrival - day > 62) AS past_retention, max(arrival - day)::INT AS longest_delay_days
    FROM (
        SELECT clicked_at::DATE AS day, min(arrived_at)::DATE AS arrival
        FROM {HISTORY} LEFT JOIN click_arrivals USING (click_id) GROUP BY click_id, clicked_at)
    GROUP BY ALL"""

_CLICKS_WITH_ALL_LABELS = f"(SELECT * FROM {HISTORY} WHERE browser IS NOT NULL AND os IS NOT NULL AND country IS NOT NULL)"

DIMENSION_CROSSTAB = f"""
    SELECT browser, os, country, count(*) AS clicks, count(DISTINCT url_id) AS links
    FROM (
        SELECT click_id, url_id, min(value) FILTER (dimension = 'browser') AS browser,
               min(value) FILTER (dimension = 'os') AS os, min(value) FILTER (dimension = 'country') AS country
        FROM {dimension_values_sql(_CLICKS_WITH_ALL_LABELS)} GROUP BY ALL)
    GROUP BY CUBE (browser, os, country) HAVING count(*) > 0"""

NET_CLICKS = f"""
    SELECT url_id, date_trunc('month', clicked_at)::DATE AS bucket, count(*) AS clicks,
           count(*) FILTER (visitor IS NULL OR previous IS NULL OR previous < clicked_at - INTERVAL 30 SECOND)
               AS net_clicks
    FROM (
        SELECT *, lag(clicked_at) OVER (PARTITION BY url_id, visitor ORDER BY clicked_at, click_id) AS previous
        FROM {HISTORY})
    GROUP BY ALL"""

PROFILE_RAW_CLICKS = f"""
    SELECT dimension, count(click_id) - count(text) AS null_rows, count(*) FILTER (trim(text, ' ') = '') AS empty_rows,
           count(*) FILTER (length(text) > cut) AS overlong_rows, coalesce(max(length(text)), 0)::INT AS longest,
           count(DISTINCT text) AS spellings, count(DISTINCT {match_key_sql("left(text, cut)")}) AS entries
    FROM (VALUES ('browser', 50), ('os', 50), ('country', 50), ('referrer', 100)) limits(dimension, cut)
    LEFT JOIN (
        SELECT click_id, unnest(['browser', 'os', 'country', 'referrer']) AS dimension,
               unnest([browser, os, country, {UNTRUNCATED_ORIGIN}]) AS text
        FROM click_history
    ) USING (dimension)
    GROUP BY dimension"""

SPELLING_VARIANTS = f"""
    SELECT *, (sum(clicks) OVER same_value)::BIGINT AS group_clicks
    FROM (SELECT dimension, spelling, value, count(*) AS clicks FROM {dimension_values_sql("click_history")} GROUP BY ALL)
    WINDOW same_value AS (PARTITION BY dimension, value) QUALIFY count(*) OVER same_value > 1"""

COMPACTION_RATIO = f"""
    SELECT url_id, raw_rows, time_rows, coalesce(value_rows, 0) AS dimension_rows,
           raw_rows / (time_rows + dimension_rows) AS ratio
    FROM (SELECT url_id, count(*) AS raw_rows FROM {HISTORY} GROUP BY url_id)
    JOIN (SELECT url_id, count(*) AS time_rows FROM {time_counts_sql(HISTORY)} WHERE {IS_ADMITTED} GROUP BY ALL) USING (url_id)
    LEFT JOIN (SELECT url_id, count(*) AS value_rows FROM {HISTORY_DIMENSION_COUNTS} GROUP BY url_id) USING (url_id)"""

AUDIT_TIME_COUNTS = f"""
    SELECT url_id, grain, bucket, coalesce(clicks, 0) AS stored_clicks, finer_clicks
    FROM {_FINER_GRAIN_TOTALS} LEFT JOIN {STORED_TIME_COUNTS} USING (url_id, grain, bucket) WHERE finer_clicks > stored_clicks"""

AUDIT_DIMENSION_TOTALS = f"""
    SELECT url_id, dimension, coalesce(min(total), 0) AS total_clicks,
           coalesce(sum(clicks), 0)::BIGINT AS dimension_clicks, total_clicks - dimension_clicks AS unattributed
    FROM (SELECT url_id, unnest(['browser', 'os', 'country', 'referrer']) AS dimension FROM {_COUNTED_LINKS})
    LEFT JOIN {_LINK_TOTALS} USING (url_id) LEFT JOIN dimension_counts USING (url_id, dimension)
    GROUP BY url_id, dimension"""

RECONCILE_ARCHIVE = f"""
    WITH on_file AS (
        SELECT click_id, url_id, clicked_at FROM click_archive WHERE {IS_COUNTABLE}
        UNION SELECT click_id, url_id, clicked_at FROM click_queue WHERE {IS_COUNTABLE} AND click_id <= {CHECKPOINT})
    SELECT url_id, bucket, raw_clicks, clicks AS stored_clicks,
           coalesce(['short', 'equal', 'more'][sign(clicks - raw_clicks) + 2], 'missing') AS status
    FROM (SELECT url_id, clicked_at::DATE AS bucket, count(*) AS raw_clicks FROM on_file GROUP BY ALL)
    LEFT JOIN (SELECT * FROM {STORED_TIME_COUNTS} WHERE grain = 1) USING (url_id, bucket)"""

CLICKS_PER_RUN = """
    WITH covered AS (
        SELECT run_id, clicked_at
        FROM (SELECT click_id, clicked_at FROM click_archive UNION SELECT click_id, clicked_at FROM click_queue) c
        ASOF JOIN (SELECT last_click_id, min(run_id) AS run_id FROM run_log GROUP BY ALL) r
            ON c.click_id <= r.last_click_id)
    SELECT run_id, run_at, count(clicked_at) AS clicks,
           count(*) FILTER (clicked_at::DATE < run_at::DATE - 30) AS too_late,
           min(clicked_at) AS oldest_click, max(clicked_at) AS newest_click
    FROM run_log LEFT JOIN covered USING (run_id) GROUP BY ALL"""

CLICK_ID_GAPS = """
    SELECT previous + 1 AS first_missing, click_id - 1 AS last_missing, click_id - previous - 1 AS missing_ids
    FROM (
        SELECT click_id, lag(click_id) OVER (ORDER BY click_id) AS previous
        FROM (SELECT click_id FROM click_archive UNION SELECT click_id FROM click_queue))
    WHERE missing_ids >= 10000"""
