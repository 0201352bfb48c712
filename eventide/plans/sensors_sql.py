"""Reference SQL for the sensor jobs, in DuckDB's dialect, over ``sensor_lines``."""

READINGS = """
SELECT seq, arrived_at, split_part(line, ',', 1) AS sensor_id,
       CAST(string_split(line, ',')[2] AS INTEGER) AS count
FROM sensor_lines
WHERE len(string_split(line, ',')) >= 2
  AND split_part(line, ',', 1) <> ''
  AND regexp_full_match(string_split(line, ',')[2], '-?[0-9]+')
  AND TRY_CAST(string_split(line, ',')[2] AS INTEGER) IS NOT NULL
"""

parse_delimited = f"SELECT seq, sensor_id, count FROM ({READINGS})"

sensor_totals = f"""
SELECT sensor_id, sum(count)::BIGINT AS total, count(*) AS lines FROM ({READINGS}) GROUP BY sensor_id
"""

running_sum = f"""
SELECT seq, sensor_id, count,
       sum(count) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM ({READINGS})
"""

_NUMBERED = f"""
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM ({READINGS})
"""

count_window_tumbling = f"""
SELECT sensor_id, (n - 1) // 6 + 1 AS window_no, sum(count)::BIGINT AS total, max(seq) AS last_seq
FROM ({_NUMBERED}) GROUP BY sensor_id, (n - 1) // 6 + 1 HAVING count(*) = 6
"""

count_window_sliding = f"""
SELECT sensor_id, n,
       sum(count) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)::BIGINT AS total,
       seq AS last_seq
FROM ({_NUMBERED}) QUALIFY n % 3 = 0
"""

keyed_state_map = f"""
SELECT seq, sensor_id, count, lag(count) OVER w AS prev_count,
       CAST(count AS BIGINT) - lag(count) OVER w AS delta
FROM ({READINGS}) WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
"""

integer_math = f"""
SELECT seq, count,
       CAST(count - 2 * trunc(count / 2) AS INTEGER) AS parity,
       CAST(trunc(count / 10) AS INTEGER) AS tens,
       CAST((trunc(count / 10) + 1) * 10 AS BIGINT) AS next_ten,
       count > 10 AS is_large
FROM ({READINGS})
"""

partition_custom = f"""
SELECT seq, sensor_id, count, CASE WHEN sensor_id = '9' THEN 0 ELSE 1 END AS partition FROM ({READINGS})
"""

_MICROS = f"SELECT *, epoch_us(arrived_at) AS t FROM ({READINGS})"

tumbling_processing_sum = f"""
SELECT sensor_id, make_timestamptz(t - t % 5000000) AS window_start,
       make_timestamptz(t - t % 5000000 + 5000000) AS window_end, sum(count)::BIGINT AS total
FROM ({_MICROS}) GROUP BY ALL
"""

sliding_processing_sum = f"""
SELECT sensor_id, make_timestamptz(s) AS window_start, make_timestamptz(s + 10000000) AS window_end,
       sum(count)::BIGINT AS total
FROM (SELECT *, t - t % 5000000 - 5000000 * k AS s FROM ({_MICROS}), range(0, 2) r(k))
GROUP BY sensor_id, s
"""

session_sum = f"""
WITH o AS (
  SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 10000000 THEN 1 ELSE 0 END AS opens
  FROM ({_MICROS}) WINDOW w AS (PARTITION BY sensor_id ORDER BY t, seq)
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT sensor_id, min(arrived_at) AS session_start, make_timestamptz(max(t) + 10000000) AS session_end,
       sum(count)::BIGINT AS total, count(*) AS lines
FROM s GROUP BY sensor_id, sid
"""

sensor_quarantine = """
SELECT seq, line, CASE
    WHEN len(string_split(line, ',')) < 2 THEN 'too_few_fields'
    WHEN split_part(line, ',', 1) = '' THEN 'empty_sensor'
    WHEN NOT regexp_full_match(string_split(line, ',')[2], '-?[0-9]+') THEN 'not_an_integer'
    ELSE 'out_of_range' END AS reason
FROM sensor_lines
WHERE NOT (len(string_split(line, ',')) >= 2
  AND split_part(line, ',', 1) <> ''
  AND regexp_full_match(string_split(line, ',')[2], '-?[0-9]+')
  AND TRY_CAST(string_split(line, ',')[2] AS INTEGER) IS NOT NULL)
"""
