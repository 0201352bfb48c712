"""Reference SQL for the multi-feed jobs, in DuckDB's dialect."""

union_streams = """
SELECT 'ad_click' AS source, kafka_partition, kafka_offset, kafka_ts, value FROM ad_click_feed
UNION ALL
SELECT 'page_status', kafka_partition, kafka_offset, kafka_ts, value FROM page_status_feed
"""
