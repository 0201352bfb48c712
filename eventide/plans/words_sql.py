"""Reference SQL for the word jobs, in DuckDB's dialect, over ``text_lines``."""

_TOKENS = """
SELECT path, line_no, u.pos, u.word
FROM (
  SELECT path, line_no,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM text_lines
), LATERAL (SELECT unnest(parts) AS word, unnest(range(1, len(parts) + 1)) AS pos) u
"""

tokenize = f"SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word FROM ({_TOKENS})"

word_count = f"SELECT word, count(*) AS count FROM ({_TOKENS}) GROUP BY word ORDER BY count DESC, word"

format_strings = f"""
SELECT word, word || ':::' || CAST(count(*) AS VARCHAR) AS message FROM ({_TOKENS}) GROUP BY word
"""

having_filter = f"SELECT word, count(*) AS frequency FROM ({_TOKENS}) GROUP BY word HAVING count(*) = 2"

retract_stream = f"""
WITH t AS (
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos) AS f, path, line_no, pos
  FROM ({_TOKENS})
), e AS (
  SELECT *, coalesce(sum(CASE WHEN f = 1 THEN 1 ELSE 2 END) OVER (
           ORDER BY path, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM t
)
SELECT CAST(before + CASE WHEN f = 1 THEN 1 ELSE 2 END AS BIGINT) AS ord, true AS is_add, word,
       CAST(f AS BIGINT) AS frequency FROM e
UNION ALL
SELECT CAST(before + 1 AS BIGINT), false, word, CAST(f - 1 AS BIGINT) FROM e WHERE f > 1
"""

udf_scalar = f"SELECT word, 1 AS one FROM ({_TOKENS}) WHERE word <> 'zorbit'"

udtf_expand = f"SELECT path, line_no, word, 1 AS one FROM ({_TOKENS})"

observed_count = "SELECT 'lines' AS stage, count(*) AS rows FROM text_lines"
