"""Benchmark decontamination by templates.

Texts are read as templates: numbers, names within a sentence and units after a
number become typed placeholders, all other words are lower-cased. Windows of
template words are hashed and joined with the windows of the benchmark, so a
question is also found when only its values were exchanged. The values must
then fit: wherever the benchmark repeats a value, the document has to repeat
the value that stands in its place, and different values have to stay
different.

Windows of the plain words, in lower case, are searched beside the templates.
Verbatim copies are therefore found whatever the case of their letters and
whatever stands before a name, and also where values outnumber words.

Everything runs in DataFrame functions. Only windows that match travel on; the
texts of documents are read again only where a match has placeholders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settled
from eventide.session import materialize

WINDOW_WORDS = 8
SHORTEST_ITEM = 5
MATCHING_WINDOWS = 3
FEW_ITEMS = 3  # wording of more items than these is a common phrase
LONG_PASSAGE = 24  # windows in a row that are evidence even if many items have them
UNITS = ("mm", "cm", "m", "km", "inches", "inch", "feet", "foot", "ft", "yards", "miles", "mile", "mg", "g", "kg",
         "grams", "kilograms", "pounds", "lbs", "ounces", "tons", "ml", "l", "liters", "litres", "gallons", "seconds",
         "minutes", "hours", "days", "weeks", "months", "years", "dollars", "cents", "euros", "percent", "meters",
         "metres", "kilometers", "kilometres", "mph", "kmh")

NAME, UNIT = "\ue000", "\ue001"  # private-use characters that mark a word as a name or a unit
TEMPLATE = f"""
transform(words, w -> xxhash64(CASE
    WHEN startswith(w, '{NAME}') THEN '<name>'
    WHEN startswith(w, '{UNIT}') THEN '<unit>'
    WHEN ascii(w) BETWEEN 48 AND 57 THEN '<number>'
    ELSE lower(w) END))
"""
PLAIN = f"transform(words, w -> xxhash64(lower(ltrim('{NAME}{UNIT}', w))))"
IS_NUMBER = "ascii(w) BETWEEN 48 AND 57"
IS_SLOT = f"(startswith(w, '{NAME}') OR startswith(w, '{UNIT}') OR {IS_NUMBER})"


def marked_words(text: Column, units: Sequence[str] = UNITS) -> Column:
    """Words and numbers of a text in order; names and units carry a mark in front."""
    text = F.regexp_replace(text, f"[{NAME}{UNIT}]", "")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(text, rf"(?i)(?<=\p{{N}} )(?=(?:{'|'.join(units)})\b)", UNIT)
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(rf"[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+|\p{{N}}+(?:[.,]\p{{N}}+)*"), F.lit(0)),
        F.array().cast("array<string>"))


def windows(lengths: Sequence[int]) -> Column:
    """All runs of ``lengths`` words, as ``array<struct<at, words, hash, plain>>`` with the hashes of both readings."""
    runs = [f"""transform(if(size(template) >= {n}, sequence(1, size(template) - {n - 1}), array()),
                          i -> named_struct('at', i, 'words', {n}, 'hash', xxhash64(slice(template, i, {n})),
                                            'plain', xxhash64(slice(plain, i, {n}))))"""
            for n in lengths]
    return F.expr(runs[0] if len(runs) == 1 else f"concat({', '.join(runs)})")


def item_windows(benchmark: DataFrame, window_words: int, min_windows: int, item_col: str, text_col: str) -> DataFrame:
    """Windows of the benchmark to search, one row for each item, place and reading (word for word or as a template).

    Equal items are searched as the one with the smallest id, and items that
    differ in their values alone share the template windows of the first of them.
    ``telling`` marks windows that few items have, or the rarest of an item that
    has none of these; ``first_holder`` is the smallest item with a window.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), marked_words(F.col(text_col)).alias("words"))
             .where(F.size("words") >= SHORTEST_ITEM)
             .groupBy(F.expr(PLAIN).alias("plain")).agg(F.min(F.struct("item", "words")).alias("i"))
             .select("i.*", "plain").withColumn("template", F.expr(TEMPLATE)))
    items = materialize(items.withColumn("values", F.expr(f"filter(words, w -> {IS_SLOT})")))
    # Items with one template and the same repeats among their values.
    family = [F.col("template"), F.expr("transform(values, v -> array_position(values, v))")]
    leaders = items.groupBy(*family).agg(F.min("item").alias("item")).select("item", F.lit(True).alias("leads"))
    length = F.least(F.size("words"), F.lit(window_words))
    lengths = [r[0] for r in items.select(length).distinct().collect()] or [window_words]
    runs = (items.join(leaders, "item", "left").withColumn("window", F.explode(windows(sorted(lengths))))
            .where(F.col("window.words") == length)
            .withColumn("words", F.expr("slice(words, window.at, window.words)"))
            .where(F.expr(f"exists(words, w -> NOT {IS_NUMBER})"))
            .withColumn("values", F.expr(f"filter(words, w -> {IS_SLOT})"))
            .select("item", "leads", "window", "values", (2 * F.size("values") <= F.col("window.words")).alias("open")))
    least = runs.groupBy("item").agg(F.count(F.lit(1)).alias("all"),
                                     F.least(F.lit(min_windows), F.count_if("open")).alias("needed_open"))
    # A window with placeholders has two rows: word for word, without values, and as a template.
    none = F.array().cast("array<string>")
    plain = F.struct(F.col("window.plain").alias("hash"), none.alias("values"))
    readings = F.when(F.col("leads") & F.col("open") & (F.size("values") > 0),
                      F.array(plain, F.struct(F.col("window.hash").alias("hash"), "values"))).otherwise(F.array(plain))
    rows = materialize(runs.withColumn("as", F.explode(readings)).join(least, "item").select(
        "item", F.col("window.at").alias("item_at"), F.col("window.words").alias("n"), "as.hash", "as.values", "open",
        F.least("all", F.lit(min_windows)).alias("needed"), "all", "needed_open"))
    holders = rows.select("hash", "item").distinct().groupBy("hash").agg(
        F.count(F.lit(1)).alias("holders"), F.min("item").alias("first_holder"))
    rows = materialize(rows.join(holders, "hash"))
    rarest = rows.groupBy("item").agg(F.min("holders").alias("rarest"))
    return rows.join(rarest, "item").withColumn(
        "telling", F.col("holders") <= F.greatest("rarest", F.lit(FEW_ITEMS))).drop("rarest")


def contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                 min_windows: int = MATCHING_WINDOWS, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: ``<id_col>, <item_col>, windows, first_word, last_word, slots``.

    One row for each place where windows of an item follow each other as in the
    item: at least ``min_windows`` of them, or all that can be searched if these
    are fewer. Windows match word for word, or as templates unless placeholders
    outnumber words in them. ``slots`` is the number of different values that
    stand for placeholders. An item that is shorter than a window is one window
    itself; items of fewer than five words and windows of numbers alone are no
    evidence and are not searched. Null and empty texts contain nothing and are
    found nowhere. Documents without a match have no row. Ids are unique and not
    null; other columns are not read.

    Wording that more than ``FEW_ITEMS`` items share, such as "which of the
    following statements", is no evidence on its own. A place needs a window that
    tells its item from others, or the whole item, or ``LONG_PASSAGE`` windows in
    a row of wording that belongs to many items; the last is reported for the
    smallest of these items. Of equal items only the smallest is reported, and a
    question with other values is reported for the smallest item that it fits.
    """
    wanted, small_wanted, _ = settled(item_windows(benchmark, window_words, min_windows, item_col, item_text_col))
    lengths = sorted(r[0] for r in wanted.select("n").distinct().collect()) or [window_words]
    _, hashes, _ = settled(wanted.select("hash").distinct())

    # Every place of a document with a window of the benchmark, whatever the number of items that have it.
    read = docs.select(F.col(id_col).alias("doc"), marked_words(F.col(text_col)).alias("words")) \
        .select("doc", F.expr(TEMPLATE).alias("template"), F.expr(PLAIN).alias("plain"))
    hits = materialize(read.select("doc", F.explode(windows(lengths)).alias("w"))
                       .select("doc", F.col("w.at").alias("at"), F.explode(
                           F.when(F.col("w.hash") == F.col("w.plain"), F.array("w.hash"))
                           .otherwise(F.array("w.hash", "w.plain"))).alias("hash"))
                       .join(hashes, "hash"))

    # Items are looked up by windows that few of them have; their other windows are looked up in place.
    place = ["doc", "item", "shift"]
    shift = F.col("at") - F.col("item_at")
    searched = F.col("telling") | (F.col("item") == F.col("first_holder"))
    found = materialize(hits.join(small_wanted.where(searched), "hash").withColumn("shift", shift))
    shared = wanted.where(~searched)
    if not shared.isEmpty():
        rest = (found.where("telling").select(*place).distinct().join(shared, "item")
                .withColumn("at", F.col("shift") + F.col("item_at")).join(hits, ["doc", "at", "hash"]))
        found = materialize(found.unionByName(rest))

    # Values in place of the placeholders, for matches that have any.
    open_slots = found.where(F.size("values") > 0)
    _, small_owners, n_owners = settled(open_slots.select("doc").distinct())
    if n_owners:
        texts = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(small_owners, "doc")
                 .select("doc", marked_words(F.col("text")).alias("words")))
        pairs = (open_slots.join(texts, "doc")
                 .select(*place, F.explode(F.arrays_zip(
                     F.col("values").alias("a"),
                     F.expr(f"filter(slice(words, at, n), w -> {IS_SLOT})").alias("b"))).alias("v"))
                 .select(*place, F.col("v.a").alias("a"), F.col("v.b").alias("b")).distinct())
        fits = (pairs.groupBy(*place).agg(F.count(F.lit(1)).alias("slots"), F.countDistinct("a").alias("a"),
                                          F.countDistinct("b").alias("b"))
                .select(*place, "slots", ((F.col("slots") == F.col("a")) & (F.col("slots") == F.col("b"))).alias("fits")))

    def matched(which: Column) -> Column:
        return F.size(F.collect_set(F.when(which, F.col("item_at"))))

    places = found.groupBy(*place).agg(
        matched(F.lit(True)).alias("windows"), matched(F.size("values") == 0).alias("verbatim"),
        matched(F.col("open")).alias("open"), F.min("needed").alias("needed"), F.min("needed_open").alias("needed_open"),
        F.min("all").alias("all"), F.max(F.col("holders") <= FEW_ITEMS).alias("told"),
        F.min("at").alias("first_word"), F.max(F.col("at") + F.col("n") - 1).alias("last_word"))
    likely = (F.col("windows") >= F.col("needed")) | ((F.col("open") > 0) & (F.col("open") >= F.col("needed_open")))
    own = F.col("told") | (F.col("windows") == F.col("all")) | (F.col("windows") >= LONG_PASSAGE)
    places = places.where(likely & own)
    if n_owners:
        places = places.join(fits, place, "left").where(
            F.coalesce("fits", F.lit(True)) | (F.col("verbatim") >= F.col("needed")))
    else:
        places = places.withColumn("slots", F.lit(0).cast("long"))
    return places.select(F.col("doc").alias(id_col), F.col("item").alias(item_col),
                         F.col("windows").cast("long").alias("windows"), "first_word",
                         "last_word", F.coalesce("slots", F.lit(0)).alias("slots"))
