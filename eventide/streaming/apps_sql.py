"""Reference SQL for what the streaming jobs over landed feeds leave behind, in DuckDB's dialect."""

from eventide.plans import ads_sql

blacklist_stream = ads_sql.ad_click_blacklist

blacklist_anti_join = f"""
SELECT c.seq, c.uid, c.aid, c.province, c.city
FROM ({ads_sql.VALID_CLICKS}) c LEFT JOIN ({ads_sql.ad_click_blacklist}) b ON c.uid = b.uid
WHERE b.ban_seq IS NULL OR c.seq <= b.ban_seq
"""

ad_click_quarantine_stream = f"""
SELECT kafka_partition, kafka_offset, value, reason FROM ({ads_sql.DECODED_CLICKS}) WHERE reason IS NOT NULL
"""
