"""Reference SQL for the name lookups, in DuckDB's dialect."""

broadcast_lookup = """
SELECT s.student_id, CASE WHEN r.student_id IS NULL THEN '' ELSE r.name END AS name, s.subject, s.score
FROM exam_scores s LEFT JOIN student_roster r ON s.student_id = r.student_id
"""

udf_with_setup = broadcast_lookup
