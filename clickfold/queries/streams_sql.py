"""DuckDB SQL equivalents of the streaming monitors' final results."""

from clickfold.queries.shared_sql import ORIGIN, match_key_sql

STREAM_NEW_REFERRERS = f"""
    SELECT min({ORIGIN}) AS origin, count(*) AS clicks, min(click_id) AS first_click_id, min(clicked_at) AS first_seen
    FROM click_queue
    WHERE referrer IS NOT NULL AND {match_key_sql(ORIGIN)} NOT IN (SELECT {match_key_sql("value")} FROM dict_referrer)
    GROUP BY {match_key_sql(ORIGIN)}"""

STREAM_DEAD_LINK_CLICKS = """
    SELECT c.url_id, clicked_at::DATE AS bucket, if(l.url_id IS NULL, 'deleted', 'expired') AS reason,
           count(*) AS clicks, max(clicked_at) AS last_click
    FROM click_queue c LEFT JOIN short_links l ON c.url_id = l.url_id
    WHERE c.url_id IS NOT NULL AND clicked_at IS NOT NULL AND (l.url_id IS NULL OR clicked_at >= expires_at)
    GROUP BY ALL"""

STREAM_CLICK_FLOODS = """
    SELECT url_id, visitor, window_start, count(*) AS clicks
    FROM (
        SELECT url_id, visitor, time_bucket(INTERVAL 5 MINUTE, clicked_at) - to_minutes(unnest([0, 5])) AS window_start
        FROM click_history WHERE url_id IS NOT NULL AND visitor IS NOT NULL AND clicked_at IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 15"""
