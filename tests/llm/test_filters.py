"""Language, toxicity, quality and benchmark filters on small made-up texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, language, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, score double"


def prose(rng: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts in two invented languages; every fifth English-like one has the made-up insult "grumblat"."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        lang = "xa" if i % 2 else "xb"
        text = prose(rng, "the an er on ti st and ing" if i % 2 else "ña cio que los mento ar ez", rng.randint(20, 120))
        rows.append((i, text + (" grumblat you" if i % 10 == 1 else ""), lang, "s", 0.5))
    rows += [(400, None, "xa", None, None), (401, "", None, "s", 1.0), (402, "12 34 !!", "xb", "s", 1.0)]
    return spark.createDataFrame(rows, DOCS)


def test_language_of_held_out_texts(texts):
    known = language.language_dictionaries(texts.where("doc_id % 4 != 0"), passages=40)
    found = texts.select("doc_id", "lang", language.identify(known, F.col("text")).alias("f")).collect()
    held = [r for r in found if r.doc_id % 4 == 0 and r.doc_id < 400]
    assert np.mean([r.f.best == r.lang for r in held]) > 0.95
    assert all(0 <= r.f.score <= 1 for r in found)
    assert [r.f.best for r in sorted(found)[-3:]] == ["und"] * 3


def test_narrow_margins_are_rejected(texts):
    same = {"aa": b"the on and", "bb": b"the on and"}
    row = texts.where("doc_id = 1").select(language.identify(same, F.col("text")).alias("f")).first().f
    assert (row.best, row.lang, row.margin, row.score) == ("aa", "und", 0.0, 0.5)


def test_language_without_labels(spark, texts):
    known = language.language_dictionaries(texts.where("false"))
    assert known == {}
    assert texts.select(language.identify(known, F.col("text")).alias("f")).where("f.best != 'und'").count() == 0


def test_toxicity_of_held_out_texts(spark, texts):
    labels = texts.select("doc_id", F.coalesce(F.col("text").contains("grumblat"), F.lit(False)).cast("int").alias("toxic"))
    model = toxicity.train(texts, labels.where("doc_id % 3 != 1"))
    scored = texts.join(labels, "doc_id").select("doc_id", "toxic", toxicity.toxicity(model, F.col("text")).alias("s"))
    rows = [r for r in scored.collect() if r.doc_id % 3 == 1 or r.doc_id >= 400]
    assert all((r.s >= 0.7) == bool(r.toxic) for r in rows) and any(r.toxic for r in rows)


def test_toxicity_without_both_labels(texts):
    labels = texts.select("doc_id", F.lit(0).alias("toxic"))
    model = toxicity.train(texts, labels)
    assert texts.select(toxicity.toxicity(model, F.col("text")).alias("s")).where("s != 0.5").count() == 0


def kneser_ney_bits(learned, text, characters):
    """Bits of ``text`` by the textbook recursion over plain dictionaries."""
    counts = {5: Counter(p[i:i + 5] for t in learned for p in ["    " + t] for i in range(len(t)))}
    for k in (4, 3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])

    def chance(gram):
        if not gram:
            return 1 / (characters + 1)
        seen = counts[len(gram)]
        n = [sum(v == k for v in seen.values()) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        taken = [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2, 0.05), 0.95 * k) for k in (1, 2, 3)]
        after = [v for g, v in seen.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        own = max(seen[gram] - taken[min(seen[gram], 3)], 0)
        return (own + sum(taken[min(v, 3)] for v in after) * chance(gram[1:])) / sum(after)

    padded = "    " + text
    return -sum(np.log2(chance(padded[i:i + 5])) for i in range(len(text)))


@pytest.mark.parametrize("place_bits", [20, 4])  # nearly all costs shipped, nearly all joined
def test_bits_equal_the_textbook_model(spark, place_bits):
    rng = random.Random(8)
    learned = ["".join(rng.choices("абçd語 ", [5, 3, 1, 2, 1, 2], k=150)) for _ in range(4)]
    tested = "аб語d çx баб"
    rows = spark.createDataFrame([(i, t, i < 4) for i, t in enumerate([*learned, tested, None, ""])],
                                 "id long, text string, learn boolean")
    got = {r.id: r.bits for r in quality.total_bits(rows, quality.train(rows), place_bits).collect()}
    assert got[4] == pytest.approx(kneser_ney_bits(learned, tested, 7)) and got[5] == got[6] == 0
    assert got[0] == pytest.approx(kneser_ney_bits(learned, learned[0], 7))


@pytest.mark.parametrize("bits", [20, 3])  # all in the table, most by text
def test_tally_equals_plain_counts_also_of_cut_texts(monkeypatch, bits):
    monkeypatch.setattr(quality, "PIECE", 64)
    texts = {learn: "".join(random.Random(learn).choices("abc語 7\n", k=1000)) for learn in (False, True)}
    tally, want = quality.Tally(bits), {}
    for learn, text in texts.items():
        tally.add([text, ""], learn)
        padded = "    " + text.replace("7", "0").replace("\n", " ")
        want[learn] = Counter(padded[i:i + 5] for i in range(1000))
    got = [Counter(), Counter()]
    for frame in tally.rows():
        for gram, n, learned in frame.itertuples(index=False):
            got[0][gram] += n
            got[1][gram] += learned
    assert got[0] == want[False] + want[True] and +got[1] == want[True]


@pytest.mark.parametrize("syllables", ["при вет мо ло ко ста рый дом же на", "é tè çon là où gré ê ma ré ù"])
def test_exchanged_letters_cost_more_in_any_script(spark, syllables):
    rng = random.Random(6)
    good = [prose(rng, syllables, 80) for _ in range(60)]
    letters = sorted(set("".join(good)) - set(" ."))
    mixed = str.maketrans(dict(zip(letters, letters[3:] + letters[:3])))
    docs = [(i, t, "xc") for i, t in enumerate(good)] + [(100 + i, t.translate(mixed), "xc") for i, t in enumerate(good[:20])]
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                                                    labels).collect()}
    assert all(kept[i] == (i < 100) for i in kept)


def test_quality_keeps_prose_and_drops_noise(spark, texts):
    noise = spark.createDataFrame([(1000 + i, "$$ ## 77 || %% " * 20, "xa", "s", 0.0) for i in range(10)], DOCS)
    labels = texts.select("doc_id", F.lit(1).alias("quality")).where("doc_id % 2 = 0 or doc_id % 3 = 0")
    kept = {r.doc_id: r.kept for r in quality.judge(texts.unionByName(noise), labels).collect()}
    assert len(kept) == 413
    assert not any(kept[i] for i in kept if i >= 1000) and not kept[400] and not kept[401]
    assert np.mean([kept[i] for i in range(400)]) > 0.97


def test_frequent_ngrams_take_little_memory_without_arrow(spark):
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    gram = F.translate(F.format_string("%05d", F.col("id")), "0123456789", "abcdefghij").alias("gram")
    costs = spark.range(100_000).select(gram, (F.col("id") + 1).alias("n"), F.lit(2.0).alias("bits"))
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    tracemalloc.start()
    try:
        keys, values = quality.frequent(costs, 18)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(setting, before)
    assert (keys != 0).sum() > 90_000 and (values[keys != 0] == 2).all()
    assert peak < 20_000_000


def test_quality_of_empty_tables(spark, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(texts.where("false"), labels).count() == 0
    assert quality.judge(texts, labels).where("kept").count() == 401


# Made-up questions: 1 verbatim, 2 with other values, 3 with values that do not fit, 4 unrelated.
ITEM = "Anna knows that Peter Miller bought 3 apples for 12 dollars and then Peter Miller ate 3 apples at home"
LEAKS = [(1, "Intro words. " + ITEM + " and more"),
         (2, "She knows that Laura Smith bought 5 apples for 9 dollars and then Laura Smith ate 5 apples at home"),
         (3, "She knows that Laura Smith bought 5 apples for 9 dollars and then Laura Smith ate 7 apples at home"),
         (4, "Nothing of the kind is said here about any fruit or any person that has ever lived anywhere"),
         (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"), (8, (ITEM + ". ") * 2)]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(10, ITEM, 1), (11, None, 1), (12, "Too short", 1), (13, "one two three four five six", 1),
                                  (14, "5 6 7 8 9 10 11 12 13 14", 1)], "item_id long, text string, doc_id int")


def test_leaks_also_with_other_values(spark, benchmark):
    docs = spark.createDataFrame(LEAKS + [(9, "he said one two three four five six to us")], "doc_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 10), (2, 10), (8, 10), (8, 10), (9, 13)]


def test_leaks_of_empty_tables(spark, benchmark):
    docs = spark.createDataFrame(LEAKS, "doc_id long, text string")
    assert decontamination.contaminated(docs.where("false"), benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.where("false")).count() == 0


def test_verbatim_copies_with_many_values_or_unmarked_names(spark):
    # Made-up questions; in 1 and 2 most windows have more values than words.
    items = [(1, "What is 12 plus 7 minus 3 times 4 ?"), (2, "Add 3 4 5 6 7 8 9 and then 2 to get the sum of all that"),
             (3, "What is the capital of France?"), (4, "Did the old king of Spain ever meet Maria Lopez there?")]
    docs = [(i, f"Question: {t} Answer: yes") for i, t in items]
    docs += [(13, items[2][1].upper()), (14, items[3][1].lower()), (24, items[3][1].replace(" ", "\n")),
             (32, "Add 5 1 2 8 6 3 7 and then 4 to get the sum of all that"), (33, "What is the capital of it all")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (13, 3), (14, 4), (24, 4), (32, 2)]


def test_common_openings_are_no_leaks(spark):
    # Made-up questions that share an opening of ten words; each ends in words of its own.
    opening = "Which of the following statements about the old world is"
    ends = [" ".join(f"{a}{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}" for a in ("true", "for", "kings", "and", "rivers"))
            for i in range(40)]
    long = " ".join(f"{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}word" for i in range(60))
    items = [(i, f"{opening} {e}") for i, e in enumerate(ends)]
    items += [(50, f"{opening} {ends[7]}")]
    items += [(100 + i, f"{long} {e}") for i, e in enumerate(ends)]  # one passage, many questions
    docs = [(i, f"{opening} my cat number {'abcdefghij'[i % 10]} and nobody else") for i in range(200)]
    docs += [(1000 + i, f"He asks: {opening} {e}, or so") for i, e in enumerate(ends)]
    docs += [(2000, long), (2001, " ".join(long.split()[:20]))]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1000 + i, i) for i in range(40)] + [(2000, 100)]
    assert all(r.windows == 8 for r in found if r.doc_id < 2000)


def test_items_that_differ_in_values_or_stand_in_others(spark):
    # Made-up questions: 0-29 differ in their numbers, 30 stands whole in 31-39.
    items = [(i, f"A farmer has {i + 2} cows and buys {3 * i + 40} more cows before the winter comes so how many are there")
             for i in range(30)]
    items += [(30, "What is the highest hill of this small country")]
    items += [(31 + i, f"What is the highest hill of this small country {w} or is there none at all")
              for i, w in enumerate("ash birch cedar elm fir larch maple oak pine".split())]
    docs = [(1, "A farmer has 777 cows and buys 888 more cows before the winter comes so how many are there"),
            (2, items[12][1]), (3, "Well: what is the highest hill of this small country?"), (4, items[35][1])]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 0), (2, 12), (3, 30), (4, 30), (4, 35)]
