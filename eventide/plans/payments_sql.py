"""Reference SQL for the sales jobs, in DuckDB's dialect, over ``category_payments``."""

_COUNTED = """
SELECT *, CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS exact,
       CAST(floor(epoch_us(paid_at) / 1000000) AS BIGINT) AS sec
FROM category_payments WHERE category IS NOT NULL AND price IS NOT NULL
"""

table_group_sum = f"""
SELECT category, CAST(round(sum(exact), 2) AS DECIMAL(18, 2)) AS total, count(*) AS payments
FROM ({_COUNTED}) GROUP BY category
"""

sql_union_all = """
SELECT seq, category, price FROM category_payments WHERE price > 99
UNION ALL
SELECT seq, category, price FROM category_payments WHERE price < 0
"""

sales_leaderboard = f"""
WITH c AS (SELECT *, (sec * 1000 + 28800000) // 86400000 AS day_no FROM ({_COUNTED})),
ticks AS (SELECT DISTINCT day_no, sec FROM c),
totals AS (
  SELECT t.day_no, t.sec, c.category, CAST(round(sum(c.exact), 2) AS DECIMAL(18, 2)) AS category_total
  FROM ticks t JOIN c ON c.day_no = t.day_no AND c.sec <= t.sec
  GROUP BY t.day_no, t.sec, c.category
),
ranked AS (
  SELECT *, CAST(round(sum(category_total) OVER (PARTITION BY day_no, sec), 2) AS DECIMAL(18, 2)) AS total,
         row_number() OVER (PARTITION BY day_no, sec ORDER BY category_total DESC, category) AS rank
  FROM totals
)
SELECT make_timestamptz((sec + 1) * 1000000) AS tick_time,
       strftime(make_timestamp((sec * 1000 + 28800000) * 1000), '%Y-%m-%d') AS day,
       total, CAST(rank AS INTEGER) AS rank, category, category_total
FROM ranked WHERE rank <= 3
"""

udaf_window_aggregate = f"""
SELECT strftime(make_timestamp((epoch_ms(paid_at) + 28800000) * 1000), '%Y-%m-%d') AS day, category,
       CAST(round(sum(exact), 2) AS DECIMAL(18, 2)) AS total
FROM ({_COUNTED}) GROUP BY ALL
"""
