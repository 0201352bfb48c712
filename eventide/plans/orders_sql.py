"""Reference SQL for the order-feed jobs, in DuckDB's dialect, over ``money_orders``."""

_W = "create_ms - ((create_ms % 5000) + 5000) % 5000"

project = """
SELECT seq, order_id, user_id, money, make_timestamptz(create_ms * 1000) AS event_time, 1 AS one FROM money_orders
"""

split_outputs = """
SELECT seq, money, CASE WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM money_orders WHERE money IS NOT NULL
"""

register_view = """
SELECT seq, order_id, user_id, money, make_timestamptz(create_ms * 1000) AS rowtime FROM money_orders
"""

keyed_max_by = """
SELECT user_id, arg_max(seq, (money, -seq)) AS seq, arg_max(order_id, (money, -seq)) AS order_id,
       max(money) AS money, arg_max(create_ms, (money, -seq)) AS create_ms
FROM money_orders WHERE money IS NOT NULL GROUP BY user_id
"""

running_max = """
SELECT seq, user_id, money, max(money) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_so_far
FROM money_orders WHERE money IS NOT NULL
"""

tumbling_event_sum = f"""
SELECT user_id, make_timestamptz(({_W}) * 1000) AS window_start, make_timestamptz(({_W} + 5000) * 1000) AS window_end,
       sum(money)::BIGINT AS money
FROM money_orders GROUP BY user_id, {_W}
"""

sql_tumble_stats = f"""
SELECT user_id, make_timestamptz(({_W}) * 1000) AS window_start, make_timestamptz(({_W} + 5000) * 1000) AS window_end,
       count(*) AS orders, max(money) AS max_money, min(money) AS min_money
FROM money_orders GROUP BY user_id, {_W}
"""

table_tumble_stats = f"""
SELECT user_id, make_timestamptz(({_W}) * 1000) AS window_start, make_timestamptz(({_W} + 5000) * 1000) AS window_end,
       count(user_id) AS orders, max(money) AS max_money, min(money) AS min_money
FROM money_orders GROUP BY user_id, {_W}
"""

window_contents = f"""
SELECT user_id, make_timestamptz(({_W}) * 1000) AS window_start, make_timestamptz(({_W} + 5000) * 1000) AS window_end,
       list_sort(list(make_timestamptz(create_ms * 1000))) AS event_times
FROM money_orders GROUP BY user_id, {_W}
"""

watermark_trace = """
SELECT seq, user_id, make_timestamptz(create_ms * 1000) AS event_time,
       make_timestamptz((max(create_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3001) * 1000) AS watermark,
       create_ms <= max(create_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3001 AS behind
FROM money_orders
"""

_CLASSIFIED = f"""
SELECT *, {_W} AS ws,
  CASE WHEN m IS NULL OR m < {_W} + 5000 + 3000 THEN 'on_time'
       WHEN m < {_W} + 5000 + 8000 THEN 'late' ELSE 'too_late' END AS status
FROM (SELECT *, max(create_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM money_orders)
"""

late_order_window_sum = f"""
SELECT user_id, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       sum(money)::BIGINT AS money, count(*) AS orders
FROM ({_CLASSIFIED}) WHERE status <> 'too_late' GROUP BY user_id, ws
"""

late_side_output = f"""
SELECT seq, order_id, user_id, money, create_ms, make_timestamptz(ws * 1000) AS window_start
FROM ({_CLASSIFIED}) WHERE status = 'too_late'
"""

allowed_lateness = f"""
WITH c AS (SELECT * FROM ({_CLASSIFIED}) WHERE status <> 'too_late'),
base AS (
  SELECT user_id, ws, sum(money) AS money, count(*) AS orders FROM c WHERE status = 'on_time' GROUP BY user_id, ws
),
late AS (
  SELECT user_id, ws,
         sum(money) OVER (PARTITION BY user_id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS money,
         row_number() OVER (PARTITION BY user_id, ws ORDER BY seq) AS k
  FROM c WHERE status = 'late'
)
SELECT user_id, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       1 AS firing, money::BIGINT AS money, orders FROM base
UNION ALL
SELECT l.user_id, make_timestamptz(l.ws * 1000), make_timestamptz((l.ws + 5000) * 1000),
       CAST(l.k + CASE WHEN b.orders IS NULL THEN 0 ELSE 1 END AS INTEGER),
       CASE WHEN l.money IS NULL AND b.money IS NULL THEN NULL
            ELSE (coalesce(l.money, 0) + coalesce(b.money, 0))::BIGINT END,
       l.k + coalesce(b.orders, 0)
FROM late l LEFT JOIN base b ON l.user_id IS NOT DISTINCT FROM b.user_id AND l.ws = b.ws
"""

append_stream = "SELECT seq, order_id, user_id, money FROM money_orders WHERE money >= 90"

connect_co_map = """
SELECT order_id, CAST(user_id AS VARCHAR) AS user_id, create_ms AS event_ms, 'money_orders' AS source FROM money_orders
UNION ALL
SELECT order_id, user_id, completed_ms, 'finished_orders' FROM finished_orders
"""

rebalance = "SELECT * FROM money_orders"

compact_partitions = "SELECT * FROM money_orders"

udf_window_process = f"""
SELECT user_id, make_timestamptz(({_W}) * 1000) AS window_start, count(*) AS orders, sum(money)::BIGINT AS money,
       arg_min(order_id, seq) AS first_order_id, arg_max(order_id, seq) AS last_order_id,
       max(create_ms) - min(create_ms) AS span_ms
FROM money_orders GROUP BY user_id, {_W}
"""

user_spend_totals = """
SELECT user_id, count(*) AS orders, CAST(sum(money) AS BIGINT) AS money
FROM (SELECT DISTINCT ON (order_id) * FROM money_orders ORDER BY order_id, seq) GROUP BY user_id
"""
