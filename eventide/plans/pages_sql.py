"""Reference SQL for the page-event jobs, in DuckDB's dialect, over ``page_status_feed``."""

_INT = """CASE WHEN json_type(value, '$.{k}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(value, '$.{k}') AS BIGINT)
     WHEN json_type(value, '$.{k}') = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.{k}'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(value, '$.{k}') AS BIGINT) END"""

json_topic_table = f"""
WITH r AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value,
         value IS NOT NULL AND regexp_matches(value, '^\\s*\\{{') AND coalesce(json_valid(value), false) AS ok
  FROM page_status_feed
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN ok THEN {_INT.format(k="user_id")} END AS user_id,
       CASE WHEN ok THEN {_INT.format(k="page_id")} END AS page_id,
       CASE WHEN ok AND json_type(value, '$.status') = 'VARCHAR' THEN json_extract_string(value, '$.status') END
         AS status,
       ok AS valid
FROM r
"""

status_filter_etl = f"""
SELECT user_id, page_id, status FROM ({json_topic_table})
WHERE valid AND user_id IS NOT NULL AND page_id IS NOT NULL AND status = 'success'
"""

page_event_quarantine = f"""
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN NOT ok THEN 'malformed' ELSE 'bad_id' END AS reason
FROM (
  SELECT *, {_INT.format(k="user_id")} AS user_id, {_INT.format(k="page_id")} AS page_id FROM (
    SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value,
           value IS NOT NULL AND regexp_matches(value, '^\\s*\\{{') AND coalesce(json_valid(value), false) AS ok
    FROM page_status_feed))
WHERE NOT ok OR user_id IS NULL OR page_id IS NULL
"""

PAGE_VIEWS = f"""
SELECT * FROM ({json_topic_table}) JOIN (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts FROM page_status_feed)
  USING (kafka_partition, kafka_offset)
WHERE valid AND user_id IS NOT NULL AND page_id IS NOT NULL
"""

site_traffic_live = f"""
WITH views AS (
  SELECT user_id, epoch_us(kafka_ts) // 1000000 AS second, (epoch_us(kafka_ts) // 1000000 + 28800) // 86400 AS day
  FROM ({PAGE_VIEWS})
), ticks AS (SELECT DISTINCT day, second FROM views)
SELECT make_timestamptz((t.second + 1) * 1000000) AS tick_time,
       strftime(make_timestamp((t.second + 28800) * 1000000), '%Y-%m-%d') AS day,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ticks t JOIN views v ON v.day = t.day AND v.second <= t.second GROUP BY t.day, t.second
"""

page_outages = f"""
WITH e AS (SELECT *, count(*) FILTER (status = 'success') OVER w AS successes,
                  min(kafka_ts) FILTER (status = 'success') OVER (PARTITION BY page_id ORDER BY kafka_ts, kafka_partition,
                    kafka_offset ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_success
           FROM ({PAGE_VIEWS}) WHERE status IN ('success', 'fail')
           WINDOW w AS (PARTITION BY page_id ORDER BY kafka_ts, kafka_partition, kafka_offset))
SELECT arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS kafka_offset, page_id,
       min(kafka_ts) AS started_at, count(*) AS failures, count(DISTINCT user_id) AS users, min(next_success) AS recovered_at
FROM e WHERE status = 'fail' GROUP BY page_id, successes HAVING count(*) >= 2
"""
