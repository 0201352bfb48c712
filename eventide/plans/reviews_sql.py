"""Reference SQL for the review jobs, in DuckDB's dialect."""

order_auto_review = """
WITH o AS (
  SELECT order_id, arg_min(user_id, seq) AS user_id, arg_min(completed_ms, seq) AS completed_ms
  FROM finished_orders GROUP BY order_id
), r AS (
  SELECT o.order_id, min(v.review_ms) AS reviewed_ms
  FROM o JOIN order_reviews v ON v.order_id = o.order_id
  WHERE v.review_ms IS NOT NULL AND v.review_ms BETWEEN o.completed_ms AND o.completed_ms + 5000
  GROUP BY o.order_id
)
SELECT o.user_id, o.order_id, o.completed_ms,
       CASE WHEN r.reviewed_ms IS NULL THEN 'auto_reviewed' ELSE 'reviewed' END AS outcome,
       coalesce(r.reviewed_ms, o.completed_ms + 5000) AS decided_ms
FROM o LEFT JOIN r ON o.order_id = r.order_id
"""

reviews_by_label = """
SELECT v.rating, l.label, count(*) AS reviews
FROM order_reviews v
LEFT JOIN (VALUES (1, 'very poor'), (2, 'poor'), (3, 'fair'), (4, 'good'), (5, 'excellent')) l(rating, label)
  ON v.rating = l.rating
GROUP BY v.rating, l.label
"""
