"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give T words and has S gives each document T / S copies
on average: a whole number for all of them and one more for some. The fraction
is rounded document against document: of a pair, words are moved at random
from one to the other until one of them is taken or left for good, and the
other carries the residue on. The expected copies of every document stay as
they were. The last residue of a source is rounded to the nearer side. Where that
leaves words missing or over, a few other documents of the source that together
have about as many are taken once more or once less.

Documents are paired within small buckets, the residues of the buckets within
buckets of buckets, and so on up a tree, each level one shuffle of a
``FAN_IN``-th of the rows of the level below. No source is gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import numbered, settled, word_count
from eventide.session import materialize

FAN_IN = 64
MAX_COPIES = 3
# Documents of each order of magnitude (power of two) that may correct a source's last residue.
CORRECTORS = 64

# Settles items[0] against items[1] and so on. The state holds the current residue (id, size, p)
# and the settled items. ``up`` and ``down`` are the words that may move to or from the residue.
SETTLE = """
aggregate(
  slice(items, 2, size(items)),
  named_struct('id', items[0].id, 'size', items[0].size, 'p', items[0].p,
               'done', cast(array() as array<struct<id:{id_type},size:double,extra:int>>)),
  (a, x) -> transform(
    transform(
      array(named_struct('up', least((1 - a.p) * a.size, x.p * x.size),
                         'down', least(a.p * a.size, (1 - x.p) * x.size),
                         'u', shiftrightunsigned(xxhash64(a.id, x.id, {seed}), 11) / {scale}D)),
      t -> named_struct('moved', if(t.u * (t.up + t.down) < t.down, t.up, -t.down),
                        'first', if(t.u * (t.up + t.down) < t.down, (1 - a.p) * a.size <= x.p * x.size,
                                    a.p * a.size <= (1 - x.p) * x.size),
                        'rise', t.u * (t.up + t.down) < t.down)),
    m -> if(m.first,
            named_struct('id', x.id, 'size', x.size, 'p', greatest(0D, least(1D, x.p - m.moved / x.size)),
                         'done', concat(a.done, array(named_struct('id', a.id, 'size', a.size,
                                                                   'extra', if(m.rise, 1, 0))))),
            named_struct('id', a.id, 'size', a.size, 'p', greatest(0D, least(1D, a.p + m.moved / a.size)),
                         'done', concat(a.done, array(named_struct('id', x.id, 'size', x.size,
                                                                   'extra', if(m.rise, 0, 1)))))))[0],
  a -> a)
"""


def source_targets(sizes: DataFrame, cap: float = MAX_COPIES) -> DataFrame:
    """Words wanted of each source: ``src, no_src, source_size, docs, target``.

    ``sizes`` has one row per source (``src, no_src, source_size, docs``).
    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight. None is asked for more than ``cap`` times what it has; the
    excess is shared again by weight.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy("no_src", "src")
    weighed = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    # Filled in the order in which sources reach their cap. With the sources before one at their
    # cap, the words left per weight are ``level``; it rises up to the last source that is capped
    # and falls after it, so its maximum is the level that all others get.
    limit = F.col("source_size") * cap
    order = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), "no_src", "src")
    whole = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least(limit.cast("double"), F.max("level").over(whole) * F.col("weight")))
            .drop("level", "weight"))


def summing_to(docs: str, words: str, id_type: str) -> str:
    """SQL for the ids of ``docs`` (longest first) that fit into ``words`` one after the other, and the words ``left``."""
    return f"""aggregate({docs}, named_struct('left', {words}, 'ids', cast(array() AS array<{id_type}>)),
        (a, x) -> if(x.size <= a.left, named_struct('left', a.left - x.size, 'ids', concat(a.ids, array(x.id))), a))"""


def corrected(drawn: DataFrame) -> DataFrame:
    """``drawn`` (``src, no_src, id, size, whole, extra, target``) with ``extra`` changed for a few documents,
    so that every source comes as near to its target as its short documents allow.

    Either documents make up the difference by themselves, or one goes beyond it
    and others lead back. A source is represented by a few documents of each
    size, never gathered.
    """
    source, id_type = ["src", "no_src"], drawn.schema["id"].dataType.simpleString()
    _, missing, _ = settled(drawn.groupBy(*source).agg(
        (F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra")))).alias("missing")).where("abs(missing) >= 1"))
    by_size = Window.partitionBy(*source, "extra", "magnitude").orderBy("size", "id")
    doc = F.struct("size", "id")
    helps = F.col("extra") == F.when(F.col("missing") > 0, 0).otherwise(1)
    plans = (drawn.join(missing, source).where("size > 0").withColumn("magnitude", F.floor(F.log2("size")))
             .withColumn("place", F.row_number().over(by_size)).where(F.col("place") <= CORRECTORS)
             .groupBy(*source, F.signum("missing").cast("int").alias("sign"), F.abs("missing").alias("gap"))
             .agg(F.sort_array(F.collect_list(F.when(helps, doc)), asc=False).alias("towards"),
                  F.sort_array(F.collect_list(F.when(~helps, doc)), asc=False).alias("back"))
             .withColumn("beyond", F.expr("array_min(filter(towards, x -> x.size > gap))"))
             .withColumn("direct", F.expr(summing_to("towards", "gap", id_type)))
             .withColumn("return", F.expr(summing_to("back", "beyond.size - gap", id_type))))
    chosen = plans.select(F.explode(F.expr("""
        if(return.left < direct.left,
           concat(array(named_struct('id', beyond.id, 'change', sign)),
                  transform(return.ids, i -> named_struct('id', i, 'change', -sign))),
           transform(direct.ids, i -> named_struct('id', i, 'change', sign)))""")).alias("c"))
    _, chosen, _ = settled(chosen.select(F.col("c.id").alias("changed"), "c.change"))
    return drawn.join(chosen, F.col("id") == F.col("changed"), "left").withColumn(
        "extra", F.col("extra") + F.coalesce("change", F.lit(0))).select(*drawn.columns)


def mix_sources(docs: DataFrame, seed: int = 29, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``<id_col>, size, source_size, target, copies``.

    ``size`` is the document's number of words, ``target`` the words wanted of
    its source. One row per document. Documents without words (null and empty
    texts too) are no part of the balance and are taken as often as their
    source's whole copies. A null source is a source of its own. Ids must be
    unique and not null. An empty table gives an empty table. Other columns are
    neither read nor returned.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("src"),
        F.col(source_col).isNull().alias("no_src"))
    sized = materialize(sized)
    totals = sized.groupBy("src", "no_src").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets, small_targets, _ = settled(source_targets(totals))
    largest = targets.agg(F.max("docs")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shared = (sized.join(small_targets, ["src", "no_src"])
              .withColumn("whole", F.floor(rate + 1e-12).cast("int"))
              .withColumn("p", F.greatest(F.lit(0.0), rate - F.col("whole"))))
    id_type = sized.schema["id"].dataType.simpleString()
    settle = SETTLE.format(id_type=id_type, seed=seed, scale=1 << 53)

    level = shared.where("size > 0").select(
        "src", "no_src", F.expr(f"pmod(xxhash64({seed}, id), (docs + {FAN_IN - 1}) div {FAN_IN})").alias("bucket"),
        F.struct("id", F.col("size").cast("double").alias("size"), "p").alias("item"))
    settled_items, reach = [], 1
    while True:
        folded = materialize(
            level.groupBy("src", "no_src", "bucket").agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("src", "no_src", "bucket", F.expr(settle).alias("out")))
        settled_items.append(folded.select("src", "no_src", F.explode("out.done").alias("d"))
                             .select("src", "no_src", "d.id", "d.size", "d.extra"))
        reach *= FAN_IN
        if reach >= largest:
            break
        level = folded.select("src", "no_src", F.expr(f"bucket div {FAN_IN}").alias("bucket"),
                              F.struct("out.id", "out.size", "out.p").alias("item"))
    settled_items.append(folded.select(
        "src", "no_src", "out.id", "out.size",
        (F.col("out.p") >= 0.5).cast("int").alias("extra")))
    settled_items.append(shared.where("size = 0").select(
        "src", "no_src", "id", F.lit(0.0).alias("size"), F.lit(0).alias("extra")))
    drawn = (reduce(DataFrame.unionByName, settled_items).join(small_targets, ["src", "no_src"])
             .select("src", "no_src", "id", "size", "source_size", "target", F.floor(rate + 1e-12).alias("whole"), "extra"))
    return corrected(drawn).select(
        F.col("id").alias(id_col), F.col("size").cast("long").alias("size"), "source_size", "target",
        (F.col("whole") + F.col("extra")).cast("int").alias("copies"))


def take_mix(docs: DataFrame, seed: int = 29, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as ``mix_sources`` takes it, all columns kept.

    Rows whose id is null or repeated are documents of their own.
    """
    rows = numbered(docs)
    _, repeated, _ = settled(rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_mix_repeated"))
                             .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_mix_repeated"))
    # Unique ids alone decide the draw, so it does not depend on how the rows are stored.
    own = F.when(F.col(id_col).isNull() | F.col("_mix_repeated").isNotNull(), F.col("_row"))
    rows = rows.join(repeated, F.col(id_col) == F.col("_mix_repeated"), "left").withColumn(
        "_mix_key", F.struct(F.col(id_col).alias("id"), own.alias("row"))).drop("_mix_repeated", "_row")
    copies = mix_sources(rows, seed, "_mix_key", text_col, source_col).where("copies > 0").select(
        F.col("_mix_key").alias("_mix_id"), F.col("copies").alias("_mix_copies"))
    joined = rows.join(copies, F.col("_mix_key") == F.col("_mix_id"))
    return (joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
            .drop("_mix_key", "_mix_id", "_mix_copies", "_mix_copy"))
