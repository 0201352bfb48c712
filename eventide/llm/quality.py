"""Quality of a text: its perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of characters, of whatever
script. One pass over all texts counts the 5-grams of all of them and of the
trusted ones. Joins by n-gram then give each 5-gram the bits that its last
character costs, so the model is spread over the cluster and grows with the
corpus.

The costs of the most frequent 5-grams, of which there is a fixed largest number,
are shipped to the tasks that read the documents. All other 5-grams of a document
are joined with their costs by n-gram, so no text is judged by a part of it.

A document is kept if its perplexity is not above that of nearly all trusted
texts of its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import IdList, settled, stored
from eventide.session import materialize

ORDER = 5
QUANTILE = 0.99
SLACK = 1.15
DEVIATION = 2.0  # of the bits of single characters, for short texts
CHECKED = 5  # one trusted text of so many sets the thresholds and is not learned from
PIECE = 1 << 20  # characters that a task looks at at once
PLACE_BITS = 20  # tables of frequent 5-grams have 2^20 places
CHOICES = 3


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every run of five characters, and a 64-bit hash of each run.

    All digits count as 0, and line breaks and tabs as spaces, so that numbers
    and layout cost the same everywhere.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).copy()
    codes[(codes >= ord("1")) & (codes <= ord("9"))] = ord("0")
    codes[(codes >= ord("\t")) & (codes <= ord("\r"))] = ord(" ")
    runs = len(codes) - ORDER + 1
    mixed = np.full(runs, ORDER, dtype=np.uint64)
    for i in range(ORDER):
        mixed ^= codes[i:i + runs]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.lib.stride_tricks.sliding_window_view(codes, ORDER), mixed


def places(mixed: np.ndarray, bits: int, choice: int = 0) -> np.ndarray:
    """Where in a table of 2^``bits`` places each hash belongs; a hash has ``CHOICES`` places."""
    return ((mixed << np.uint64(choice * bits)) >> np.uint64(64 - bits)).astype(np.int64)


def as_text(runs: np.ndarray) -> list[str]:
    """The 5-grams with these code points."""
    joined = runs.tobytes().decode("utf-32-le")
    return [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)]


def pieces(texts: Iterable[str]) -> Iterator[str]:
    """Each text after four spaces, cut to ``PIECE`` characters; pieces overlap, so no 5-gram is lost."""
    for text in texts:
        text = " " * (ORDER - 1) + text
        for start in range(0, len(text) - ORDER + 1, PIECE):
            yield text[start:start + PIECE + ORDER - 1]


class Tally:
    """Counts of 5-grams: of most in a table of fixed size, of those that find their place taken by text."""

    def __init__(self, bits: int = PLACE_BITS):
        self.bits = bits
        self.keys, self.runs = np.zeros(1 << bits, np.uint64), np.zeros((1 << bits, ORDER), np.uint32)
        self.n, self.others = np.zeros((2, 1 << bits), np.int64), (Counter(), Counter())

    def add(self, texts: Iterable[str], learn: bool) -> None:
        for piece in pieces(texts):
            runs, mixed = windows(piece)
            place = places(mixed, self.bits)
            free = np.flatnonzero(self.keys[place] == 0)
            if len(free):
                taken, first = np.unique(place[free], return_index=True)
                self.keys[taken], self.runs[taken] = mixed[free[first]], runs[free[first]]
            known = self.keys[place] == mixed
            np.add.at(self.n[int(learn)], place[known], 1)
            if not known.all():
                self.others[int(learn)].update(as_text(runs[~known]))

    def rows(self) -> Iterator[pd.DataFrame]:
        """``gram, n, learned`` of all that was counted by text, then of the table."""
        yield from self.spill()
        seen = np.flatnonzero(self.n.any(0))
        for start in range(0, len(seen), 100_000):
            part = seen[start:start + 100_000]
            yield pd.DataFrame({"gram": as_text(self.runs[part]), "n": self.n[:, part].sum(0), "learned": self.n[1, part]})

    def spill(self) -> Iterator[pd.DataFrame]:
        for learn, counts in enumerate(self.others):
            if counts:
                n = np.fromiter(counts.values(), np.int64, len(counts))
                yield pd.DataFrame({"gram": list(counts), "n": n, "learned": n * learn})
                counts.clear()


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram, n, learned``: occurrences of each 5-gram in all texts and in those with ``learn``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tally = Tally()
        for frame in batches:
            for learn, group in frame.groupby("learn")["text"]:
                tally.add(group, bool(learn))
            if max(map(len, tally.others)) > 1 << PLACE_BITS:
                yield from tally.spill()
        yield from tally.rows()

    return (texts.where("text != ''").select("text", "learn").mapInPandas(count, "gram string, n long, learned long")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))


def discount(times: list[int]) -> Column:
    """What is taken from an n-gram seen ``n`` times; ``times`` says how many were seen once to four times."""
    share = times[0] / (times[0] + 2 * times[1]) if times[0] else 0.5
    steps = [k - (k + 1) * share * times[k] / times[k - 1] if times[k - 1] else 0.5 * k for k in (1, 2, 3)]
    once, twice, more = (min(max(s, 0.05), 0.95 * k) for k, s in enumerate(steps, 1))
    return F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)


def chances(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram, chance`` of the last character of each ``gram`` in ``wanted`` after those before it.

    ``counts`` holds ``gram, n`` of the n-grams learned. Lower orders count in how
    many different contexts an n-gram was seen. Each order takes a discount from
    its n-grams and gives what it took to the next lower one; below the first,
    all characters that occur are equally likely. Every join is by n-gram,
    context or ending, which at most as many rows share as there are characters.
    """
    context, ending = F.substring("gram", 1, order - 1), F.substring("gram", 2, order - 1)
    taken = discount(list(counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()))
    contexts = counts.groupBy(context.alias("context")).agg(
        F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left"))
    own = counts.withColumn("own", F.col("n") - taken).drop("n")
    # Merge joins: these tables grow with the corpus and are not gathered in the driver.
    rows = (wanted.join(own.hint("merge"), "gram", "left")
            .withColumn("context", context).join(contexts.hint("merge"), "context", "left"))
    if order == 1:
        rows = rows.withColumn("lower", F.lit(1.0 / (wanted.count() + 1)))
    else:
        fewer = stored(counts.groupBy(ending.alias("gram")).agg(F.count(F.lit(1)).alias("n")), f"grams-{order - 1}")
        endings = stored(wanted.select(ending.alias("gram")).distinct(), f"endings-{order - 1}")
        lower = stored(chances(endings, fewer, order - 1), f"chances-{order - 1}").toDF("ending", "lower")
        rows = rows.withColumn("ending", ending).join(lower.hint("merge"), "ending")
    return rows.select("gram", (F.coalesce(F.col("own") / F.col("total"), F.lit(0.0))
                                + F.coalesce("left", F.lit(1.0)) * F.col("lower")).alias("chance"))


def train(texts: DataFrame) -> DataFrame:
    """``gram, n, bits`` of every 5-gram in ``texts`` (``text, learn``), learned from the rows with ``learn``."""
    counts = stored(count_ngrams(texts), "grams")
    learned = counts.where("learned > 0").select("gram", F.col("learned").alias("n"))
    bits = chances(counts.select("gram"), learned).select("gram", (-F.log2("chance")).alias("bits"))
    return stored(counts.select("gram", "n").join(bits.hint("merge"), "gram"), "costs")


def frequent(costs: DataFrame, bits: int = PLACE_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and cost of the most frequent 5-grams, each at one of the places that its hash names.

    At most half as many are taken as there are places. The more frequent comes
    first; 5-grams that find all their places taken are joined like rare ones.
    """
    @F.pandas_udf("long")
    def hashed(grams: pd.Series) -> pd.Series:
        return pd.Series(windows("".join(grams))[1][::ORDER].view(np.int64))

    most, held = 1 << (bits - 1), costs.count()
    if held > most:
        least = costs.agg(F.percentile_approx("n", 1 - 0.9 * most / held, 10_000)).first()[0]
        costs = costs.where(F.col("n") > least)
    # Arrow columns, also where the session turns Arrow off: as row objects they take many times the memory.
    rows = costs.select(hashed("gram").alias("key"), F.col("bits").cast("float"), "n").toArrow().to_pandas()
    rows = rows.sort_values("n", ascending=False)
    keys, values = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits, dtype=np.float32)
    mixed, cost = rows["key"].to_numpy(np.int64).view(np.uint64), rows["bits"].to_numpy(np.float32)
    for choice in range(CHOICES):
        place, one = np.unique(places(mixed, bits, choice), return_index=True)
        one, place = one[keys[place] == 0], place[keys[place] == 0]
        keys[place], values[place] = mixed[one], cost[one]
        mixed, cost = np.delete(mixed, one), np.delete(cost, one)
    return keys, values


def total_bits(texts: DataFrame, costs: DataFrame, place_bits: int = PLACE_BITS) -> DataFrame:
    """``texts`` with the bits of all characters of ``text`` in place of it; ``id`` is unique."""
    shipped = texts.sparkSession.sparkContext.broadcast(frequent(costs, place_bits))

    @F.pandas_udf("struct<bits:double, rare:array<string>>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys, values = shipped.value
        for batch in batches:
            bits, rare = [], []
            for text in batch:
                total, rest = 0.0, []
                for piece in pieces([text or ""]):
                    runs, mixed = windows(piece)
                    for choice in range(CHOICES):
                        place = places(mixed, place_bits, choice)
                        known = keys[place] == mixed
                        total += float(values[place[known]].sum(dtype="float64"))
                        runs, mixed = runs[~known], mixed[~known]
                    rest += as_text(runs)
                bits.append(total)
                rare.append(rest)
            yield pd.DataFrame({"bits": bits, "rare": rare})

    others = [c for c in texts.columns if c != "text"]
    read = stored(texts.select(*others, measure("text").alias("m")).select(*others, "m.*"), "measured")
    shipped.destroy()
    rows = read.select("id", F.explode("rare").alias("gram")).groupBy("id", "gram").agg(F.count(F.lit(1)).alias("times"))
    rest = (rows.join(costs.select("gram", F.col("bits").alias("each")).hint("merge"), "gram")
            .groupBy("id").agg(F.sum(F.col("times") * F.col("each")).alias("more")))
    return read.join(rest, "id", "left").select(*others, (F.col("bits") + F.coalesce("more", F.lit(0.0))).alias("bits"))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, slack: float = SLACK, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang", label_col: str = "quality",
          place_bits: int = PLACE_BITS) -> DataFrame:
    """``<id_col>, <lang_col>, perplexity, threshold, kept`` of every document.

    Trusted are documents with label 1 in ``labels``. The model learns from four
    fifths of them. The threshold of a language is the ``quantile`` of the
    perplexity of the others (of all its trusted texts, if there are no others)
    times ``slack``, and one standard error more for what a short text owes to
    chance; a language without trusted texts (and rows without language) use that
    of all trusted texts. Null and empty texts have no perplexity and are not
    kept. Ids are whole numbers, unique and not null. An empty table gives an
    empty table; without trusted texts everything that has text is kept.
    """
    good = IdList(labels.where(F.col(label_col) == 1).select(F.col(id_col).cast("long").alias("id")))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).alias("text"))
    checked = F.pmod(F.crc32(F.col("id").cast("string")), F.lit(CHECKED)) == 0
    rows = good.mark(rows, "trusted")
    costs = train(rows.select("text", (F.col("trusted") & ~checked).alias("learn")))
    scored = total_bits(rows.withColumn("chars", F.length("text")), costs, place_bits)
    scored = materialize(scored.withColumn("perplexity", F.when(F.col("chars") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("chars")))))
    trusted = scored.where("trusted and perplexity is not null")
    cut = slack * F.coalesce(F.percentile_approx(F.when(checked, F.col("perplexity")), quantile, 10_000),
                             F.percentile_approx("perplexity", quantile, 10_000))
    overall = trusted.agg(cut).first()[0]
    _, by_lang, _ = settled(trusted.where("lang is not null").groupBy("lang").agg(cut.alias("own")))
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf")).cast("double"))
    chance = F.pow(F.lit(2.0), DEVIATION / F.sqrt("chars"))
    return scored.join(by_lang, "lang", "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold * chance, F.lit(False)).alias("kept"))
