"""Jobs over several landed topic feeds at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

TOPIC_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_ts", "value"]


def merge_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows of same-shaped feeds in one stream, tagged by ``source``, duplicates kept."""
    parts = [df.select(F.lit(name).alias("source"), *TOPIC_COLUMNS) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    """The click and page-event feeds merged into one stream of topic records."""
    return merge_feeds({"ad_click": read_table(spark, root, "ad_click_feed"),
                        "page_status": read_table(spark, root, "page_status_feed")})
