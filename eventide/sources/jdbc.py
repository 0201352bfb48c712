"""Relational databases over JDBC: parallel scans, polling, appends and upserts.

Connection details (URL, user, password, driver) are always parameters; the
library names no host or credential. The JDBC driver jar of the database
must be on the Spark classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str], partition_column: str,
              lower: int, upper: int, partitions: int, properties: dict[str, str]) -> DataFrame:
    """Read ``columns`` of ``table`` in ``partitions`` parallel range reads of ``partition_column``.

    Bounds only shape the ranges; rows outside them are still read by the
    first and last range. Filters on the result are pushed to the database.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties)
    return df.select(*columns)


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_poll(spark: SparkSession, url: str, table: str, columns: Sequence[str], partition_column: str,
              partitions: int, properties: dict[str, str], sink_path: str, checkpoint: str,
              interval: str = "5 seconds", polls: int | None = None):
    """Re-read the whole table on a timer and append every row, tagged with ``poll_id``.

    A rate source drives the timer; each micro-batch runs one partitioned scan
    and appends it with the batch number as ``poll_id`` (1, 2, ...). Returns the
    running query; it stops itself after ``polls`` polls when given.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def poll(_: DataFrame, batch_id: int) -> None:
        if polls is not None and batch_id >= polls:
            return
        lo, hi = id_bounds(spark, url, table, partition_column, properties)
        rows = jdbc_scan(spark, url, table, columns, partition_column, lo, hi + 1, partitions, properties)
        (rows.withColumn("poll_id", F.lit(batch_id + 1))
         .write.parquet(f"{sink_path}/poll={batch_id + 1}/attempt={uuid.uuid4().hex}"))

    return (ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], id_column: str = "id") -> None:
    """Append rows to an existing table and let the database assign ``id_column``."""
    rows = df.drop(id_column) if id_column in df.columns else df
    rows.write.jdbc(url, table, mode="append", properties=properties)


MERGE_TEMPLATES = {
    # ANSI MERGE (Derby, DB2, Oracle, SQL Server, PostgreSQL 15+).
    "merge": ("MERGE INTO {table} t USING {staging} s ON {on} "
              "WHEN MATCHED THEN UPDATE SET {set} "
              "WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"),
    # MySQL and MariaDB.
    "mysql": ("INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
              "ON DUPLICATE KEY UPDATE {mysql_set}"),
}


def upsert_statement(table: str, staging: str, keys: Sequence[str], values: Sequence[str],
                     dialect: str = "merge") -> str:
    """The set-based statement that applies a staging table of absolute values."""
    cols = [*keys, *values]
    return MERGE_TEMPLATES[dialect].format(
        table=table, staging=staging,
        on=" AND ".join(f"t.{k} = s.{k}" for k in keys),
        set=", ".join(f"{v} = s.{v}" for v in values),
        mysql_set=", ".join(f"{v} = VALUES({v})" for v in values),
        cols=", ".join(cols), vals=", ".join(f"s.{c}" for c in cols))


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict[str, str],
                staging: str | None = None, dialect: str = "merge") -> None:
    """Set each key's stored values to the given absolute values, inserting new keys.

    Rows are written in parallel to a staging table made for this call, then
    one statement merges the whole batch and the staging table is dropped.
    Duplicate keys in a batch must be resolved first (see
    ``keyed.latest_absolute``). Replaying a batch leaves the table unchanged.
    """
    staging = staging or f"{table}_stage_{uuid.uuid4().hex[:12]}"
    values = [c for c in df.columns if c not in keys]
    df.write.jdbc(url, staging, mode="errorifexists", properties=properties)
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_statement(table, staging, keys, values, dialect))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        stmt.close()
    finally:
        conn.close()
