"""Decoding, sinks and streams, on small inputs built here."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventide.functions.json import with_click, with_page_event
from eventide.plans import words
from eventide.sources.jdbc import upsert_statement
from eventide.sources.keyed import KeyedTable
from eventide.sources.kv import write_hash
from eventide.streaming.words import ingest_lines, insert_only, stored_word_counts, word_count_stream

# Made-up click values for the test, valid and deliberately broken.
CLICK_VALUES = [
    ('{"advertiseId":"ad_1","clickTime":5,"clickUserCity":"c ","clickUserId":"U1","clickUserProvince":"p"}', None),
    ('{"clickUserProvince": "p", "clickUserId": "U1", "clickUserCity": "c", "clickTime": "7", '
     '"advertiseId": "ad_1", "sdk": "4.1.0"}', None),
    (None, "null_value"),
    ('{"advertiseId":"ad_1","clickTime":5', "malformed"),
    ('[1, 2]', "malformed"),
    ('{"advertiseId":"","clickTime":5,"clickUserCity":"c","clickUserId":"U1","clickUserProvince":"p"}',
     "missing_field"),
    ('{"advertiseId":"ad_1","clickUserCity":"c","clickUserId":"U1","clickUserProvince":null}', "missing_field"),
    ('{"advertiseId":"ad_1","clickTime":"5x","clickUserCity":"c","clickUserId":"U1","clickUserProvince":"p"}',
     "bad_type"),
    ('{"advertiseId":7,"clickTime":5,"clickUserCity":"c","clickUserId":"U1","clickUserProvince":"p"}', "bad_type"),
    ('{"advertiseId":"ad_1","clickTime":1.5,"clickUserCity":"c","clickUserId":"U1","clickUserProvince":"p"}',
     "bad_type"),
]


def test_click_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _ in CLICK_VALUES], "value string")
    got = [(r.reason, r.click_ms, r.city) for r in with_click(df).collect()]
    assert [g[0] for g in got] == [want for _, want in CLICK_VALUES]
    assert got[0][1:] == (5, "c ") and got[1][1] == 7


def test_page_ids_bare_quoted_and_padded(spark):
    # Made-up page events for the test.
    values = ['{"user_id": "007", "page_id": 3, "status": "success "}', '{"user_id": "n/a", "page_id": "1"}', "oops"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r.user_id, r.page_id, r.status, r.is_object) for r in with_page_event(df).collect()]
    assert got == [(7, 3, "success ", True), (None, 1, None, True), (None, None, None, False)]


def test_compact_click_json_round_trips(spark):
    from eventide.plans.ads import click_messages

    clicks = spark.createDataFrame([(1, "ad_1", 5, 'U"1\\', "北京", "c\n")],
                                   "seq long, aid string, click_ms long, uid string, province string, city string")
    value = click_messages(clicks).first().value
    assert value == '{"advertiseId":"ad_1","clickTime":5,"clickUserCity":"c\\n","clickUserId":"U\\"1\\\\",' \
                    '"clickUserProvince":"北京"}'


def test_keyed_table_replay_changes_nothing(spark, scratch):
    t = KeyedTable(spark, f"{scratch}/t", ["k"])
    t.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"), 0)
    t.upsert(spark.createDataFrame([("a", 3)], "k string, n int"), 1)
    t.upsert(spark.createDataFrame([("a", 3)], "k string, n int"), 1)
    assert sorted(tuple(r) for r in t.read().collect()) == [("a", 3), ("b", 1)]


def test_upsert_statement_is_set_based():
    sql = upsert_statement("clicks", "stage", ["day", "aid"], ["count"])
    assert sql.startswith("MERGE INTO clicks t USING stage s ON t.day = s.day AND t.aid = s.aid")
    assert "UPDATE SET count = s.count" in sql


def test_hash_sink_writes_every_field_once_per_run(spark, scratch):
    class FileHash:
        """A stand-in hash store for the test: appends HSET commands to a file per client."""

        def __init__(self, folder):
            import uuid

            self.f = open(f"{folder}/{uuid.uuid4().hex}", "w", encoding="utf-8")

        def hset_many(self, name, mapping):
            for k, v in mapping.items():
                self.f.write(f"{name}\t{k}\t{v}\n")

        def close(self):
            self.f.close()

    counts = spark.createDataFrame([("a", 2), ("b", 1), ("", 3)], "word string, count long")
    write_hash(counts, "word", "count", "WordCount", lambda: FileHash(scratch), batch_rows=2)
    write_hash(counts, "word", "count", "WordCount", lambda: FileHash(scratch), batch_rows=2)
    seen = {}
    for name in os.listdir(scratch):
        for line in open(f"{scratch}/{name}", encoding="utf-8"):
            h, k, v = line.rstrip("\n").split("\t")
            seen[(h, k)] = v
    assert seen == {("WordCount", "a"): "2", ("WordCount", "b"): "1", ("WordCount", ""): "3"}


def _land(folder, name, lines):
    tmp = f"{folder}/.{name}.tmp"
    with open(tmp, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.rename(tmp, f"{folder}/{name}")


@pytest.mark.parametrize("per_trigger", [1, 2])
def test_stream_word_count_equals_batch_across_restarts(spark, scratch, per_trigger):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    texts = [["a b", "b  c "], ["", "   ", "a"], ["Á a", "zorbit a"]]
    for i, lines in enumerate(texts):
        _land(landing, f"f{i}.txt", lines)
        q = word_count_stream(spark, landing, f"{scratch}/table", f"{scratch}/msg", f"{scratch}/ck",
                              max_files_per_trigger=per_trigger)
        q.awaitTermination()
    streamed = sorted(tuple(r) for r in stored_word_counts(spark, f"{scratch}/table").collect())
    batch_lines = spark.createDataFrame([(x,) for t in texts for x in t], "value string")
    batch = sorted(tuple(r) for r in words.word_counts(batch_lines).collect())
    assert streamed == batch


def test_line_ingestion_takes_each_file_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(3):
        _land(landing, f"f{i}.txt", [f"line {i}", ""])
        ingest_lines(spark, landing, f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    ingest_lines(spark, landing, f"{scratch}/sink", f"{scratch}/ck").awaitTermination()
    got = sorted(r.value for r in spark.read.parquet(f"{scratch}/sink").collect())
    assert got == ["", "", "", "line 0", "line 1", "line 2"]


def test_insert_only_mode_refuses_updating_aggregate(spark, scratch):
    os.makedirs(f"{scratch}/in")
    counts = spark.readStream.text(f"{scratch}/in").groupBy("value").agg(F.count("*").alias("n"))
    with pytest.raises(AnalysisException):
        insert_only(counts, f"{scratch}/out", f"{scratch}/ck")
