"""Reference SQL for the ad-click jobs, in DuckDB's dialect.

Each constant states, over views named after the landed tables, what the job
of the same name returns. The SQL takes the direct single-node route (global
window functions) that the Spark jobs avoid, so it is an independent check.
"""

# Valid clicks, one per offset (least seq), with the reason for invalid ones.
DECODED_CLICKS = """
WITH first_copy AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY seq) AS rn
    FROM ad_click_feed) WHERE rn = 1
), typed AS (
  SELECT seq, kafka_partition, kafka_offset, value,
         value IS NOT NULL AND regexp_matches(value, '^\\s*\\{') AND coalesce(json_valid(value), false) AS is_obj
  FROM first_copy
), fields AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.advertiseId') END AS t_aid,
    CASE WHEN is_obj THEN json_type(value, '$.clickTime') END AS t_ct,
    CASE WHEN is_obj THEN json_type(value, '$.clickUserId') END AS t_uid,
    CASE WHEN is_obj THEN json_type(value, '$.clickUserProvince') END AS t_prov,
    CASE WHEN is_obj THEN json_type(value, '$.clickUserCity') END AS t_city,
    CASE WHEN is_obj THEN json_extract_string(value, '$.advertiseId') END AS aid,
    CASE WHEN is_obj THEN json_extract_string(value, '$.clickTime') END AS ct_text,
    CASE WHEN is_obj THEN json_extract_string(value, '$.clickUserId') END AS uid,
    CASE WHEN is_obj THEN json_extract_string(value, '$.clickUserProvince') END AS province,
    CASE WHEN is_obj THEN json_extract_string(value, '$.clickUserCity') END AS city
  FROM typed
), judged AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT is_obj THEN 'malformed'
      WHEN coalesce(t_aid, 'NULL') = 'NULL' OR coalesce(t_ct, 'NULL') = 'NULL'
        OR coalesce(t_uid, 'NULL') = 'NULL' OR coalesce(t_prov, 'NULL') = 'NULL'
        OR coalesce(t_city, 'NULL') = 'NULL'
        OR (t_aid = 'VARCHAR' AND aid = '') OR (t_ct = 'VARCHAR' AND ct_text = '')
        OR (t_uid = 'VARCHAR' AND uid = '') OR (t_prov = 'VARCHAR' AND province = '')
        OR (t_city = 'VARCHAR' AND city = '') THEN 'missing_field'
      WHEN t_aid <> 'VARCHAR' OR t_uid <> 'VARCHAR' OR t_prov <> 'VARCHAR' OR t_city <> 'VARCHAR'
        OR NOT (t_ct IN ('BIGINT', 'UBIGINT')
                OR (t_ct = 'VARCHAR' AND regexp_full_match(ct_text, '-?[0-9]+')
                    AND TRY_CAST(ct_text AS BIGINT) IS NOT NULL)) THEN 'bad_type'
    END AS reason,
    TRY_CAST(ct_text AS BIGINT) AS click_ms
  FROM fields
)
SELECT seq, kafka_partition, kafka_offset, value, aid, click_ms, uid, province, city, reason,
       strftime(make_timestamp((click_ms + 28800000) * 1000), '%Y-%m-%d') AS day
FROM judged
"""

VALID_CLICKS = f"SELECT * FROM ({DECODED_CLICKS}) WHERE reason IS NULL"

click_quarantine = f"""
SELECT seq, kafka_partition, kafka_offset, value, reason
FROM ({DECODED_CLICKS}) WHERE reason IS NOT NULL
"""

ad_clicks_by_region = f"""
SELECT day, province, city, aid, CAST(count(*) AS INTEGER) AS count
FROM ({VALID_CLICKS}) GROUP BY day, province, city, aid
"""

_GROUP_RANKS = f"""
SELECT *, row_number() OVER (PARTITION BY day, uid, aid ORDER BY seq) AS n FROM ({VALID_CLICKS})
"""

_BANS = f"""
SELECT uid, arg_min(day, seq) AS day, arg_min(aid, seq) AS aid, min(seq) AS ban_seq
FROM ({_GROUP_RANKS}) WHERE n = 61 GROUP BY uid
"""

ad_click_blacklist = _BANS

ad_user_click_counts = f"""
SELECT c.day, c.uid, c.aid, count(*) AS count
FROM ({VALID_CLICKS}) c LEFT JOIN ({_BANS}) b ON c.uid = b.uid
WHERE b.ban_seq IS NULL OR c.seq <= b.ban_seq
GROUP BY c.day, c.uid, c.aid
"""

_TREND_ROWS = f"""
WITH m AS (
  SELECT click_ms,
         max(click_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ({VALID_CLICKS})
), w AS (
  SELECT click_ms - (click_ms % 10000 + 10000) % 10000 + 10000 AS b_end, m, j
  FROM m, range(0, 6) t(j)
)
SELECT b_end, b_end + j * 10000 AS w_end FROM w WHERE m IS NULL OR m < b_end + j * 10000 + 5000
"""

ad_click_trend = f"""
SELECT make_timestamptz((w_end - 60000) * 1000) AS window_start,
       make_timestamptz(w_end * 1000) AS window_end,
       make_timestamptz(b_end * 1000) AS bucket_end,
       strftime(make_timestamp((b_end + 28800000) * 1000), '%H:%M:%S') AS xtime,
       count(*) AS clicks
FROM ({_TREND_ROWS}) GROUP BY w_end, b_end
"""

json_snapshot_sink = f"""
SELECT window_end,
       '[' || string_agg('{{"xtime":"' || xtime || '","yclick":"' || CAST(clicks AS VARCHAR) || '"}}', ','
                         ORDER BY xtime) || ']' AS snapshot
FROM ({ad_click_trend}) GROUP BY window_end
"""

latest_n_buckets = f"""
WITH w AS (
  SELECT click_ms - (click_ms % 10000 + 10000) % 10000 + 10000 * j AS w_end
  FROM ({VALID_CLICKS}), range(1, 7) t(j)
)
SELECT make_timestamptz((w_end - 60000) * 1000) AS window_start, make_timestamptz(w_end * 1000) AS window_end,
       count(*) AS clicks
FROM w GROUP BY w_end ORDER BY w_end DESC LIMIT 24
"""

kafka_source = """
SELECT kafka_partition, kafka_offset, kafka_ts, value FROM ad_click_feed
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY seq) = 1
"""

publish_events_json = f"""
SELECT json_object('advertiseId', aid, 'clickTime', click_ms, 'clickUserCity', city,
                   'clickUserId', uid, 'clickUserProvince', province)::VARCHAR AS value
FROM ({VALID_CLICKS})
"""

ad_clicks_vs_yesterday = f"""
WITH n AS (SELECT click_ms // 3600000 AS hour, aid, count(*) AS n FROM ({VALID_CLICKS})
           WHERE click_ms BETWEEN 0 AND 253402300799999 GROUP BY ALL),
ads AS (SELECT hour, aid FROM n UNION SELECT hour + 24, aid FROM n WHERE hour + 24 IN (SELECT hour FROM n))
SELECT make_timestamptz(ads.hour * 3600000000) AS hour_start, ads.aid, coalesce(t.n, 0) AS clicks,
       coalesce(y.n, 0) AS clicks_yesterday
FROM ads LEFT JOIN n t ON t.hour = ads.hour AND t.aid = ads.aid LEFT JOIN n y ON y.hour = ads.hour - 24 AND y.aid = ads.aid
"""
