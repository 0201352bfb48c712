"""Reference SQL for the audience jobs, in DuckDB's dialect."""

from eventide.plans.ads_sql import VALID_CLICKS
from eventide.plans.pages_sql import PAGE_VIEWS

ad_reach = f"""
WITH c AS (SELECT day, aid, uid FROM ({VALID_CLICKS}) WHERE click_ms BETWEEN -28800000 AND 253402271999999),
d AS (SELECT DISTINCT day, aid FROM c)
SELECT d.day, d.aid, count(*) FILTER (c.day = d.day) AS clicks, count(DISTINCT c.uid) FILTER (c.day = d.day) AS users,
       count(DISTINCT c.uid) - count(DISTINCT c.uid) FILTER (c.day < d.day) AS new_users, count(DISTINCT c.uid) AS reach
FROM d JOIN c ON c.aid = d.aid AND c.day <= d.day GROUP BY d.day, d.aid
"""

ads_clicked_together = f"""
WITH s AS (SELECT DISTINCT aid, uid FROM ({VALID_CLICKS})), n AS (SELECT aid, count(*) AS n FROM s GROUP BY aid)
SELECT a.aid AS aid_a, b.aid AS aid_b, any_value(na.n) AS users_a, any_value(nb.n) AS users_b, count(*) AS users_both,
       count(*) / (any_value(na.n) + any_value(nb.n) - count(*)) AS similarity
FROM s a JOIN s b ON a.uid = b.uid AND a.aid < b.aid JOIN n na ON na.aid = a.aid JOIN n nb ON nb.aid = b.aid
GROUP BY a.aid, b.aid
"""

visitor_retention = f"""
WITH v AS (SELECT DISTINCT user_id, CAST(to_timestamp(epoch(kafka_ts) + 28800) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({PAGE_VIEWS})),
f AS (SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id),
n AS (SELECT first_day, count(*) AS newcomers FROM f GROUP BY first_day)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, strftime(day, '%Y-%m-%d') AS day,
       CAST(day - first_day AS INTEGER) AS days_since, count(*) AS visitors, any_value(newcomers) AS newcomers
FROM v JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, day
"""
