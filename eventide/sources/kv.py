"""Key-value hash sink: the latest value per field in one hash.

Each task opens one client through ``client_factory`` and sends its rows as
pipelined ``HSET hash field value`` commands, a batch at a time. Values are
absolute, so replaying the same rows leaves the hash unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashClient(Protocol):
    def hset_many(self, name: str, mapping: dict[str, str]) -> None: ...

    def close(self) -> None: ...


class RedisHashClient:
    """A Redis client for the sink; needs the ``redis`` package on the workers."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        import redis

        self._r = redis.Redis(host=host, port=port, db=db, password=password)

    def hset_many(self, name: str, mapping: dict[str, str]) -> None:
        pipe = self._r.pipeline(transaction=False)
        pipe.hset(name, mapping=mapping)
        pipe.execute()

    def close(self) -> None:
        self._r.close()


def redis_factory(host: str, port: int = 6379, db: int = 0, password: str | None = None) -> Callable[[], HashClient]:
    """A picklable factory that opens a Redis client on the worker."""
    return lambda: RedisHashClient(host, port, db, password)


def write_hash(df: DataFrame, field: str, value: str, hash_name: str,
               client_factory: Callable[[], Any], batch_rows: int = 1000) -> None:
    """Write ``field -> value`` of every row into the hash ``hash_name``."""
    rows = df.select(F.col(field).cast("string").alias("f"), F.col(value).cast("string").alias("v"))

    def send(part: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for r in part:
                batch[r["f"]] = r["v"]
                if len(batch) >= batch_rows:
                    client.hset_many(hash_name, batch)
                    batch = {}
            if batch:
                client.hset_many(hash_name, batch)
        finally:
            client.close()

    rows.foreachPartition(send)
