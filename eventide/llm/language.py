"""Language identification by compression.

Every language known from labelled text gets a Zstandard dictionary of raw
text. A text is encoded once with each dictionary, and the language whose
dictionary gives the fewest bytes is its own. Texts are encoded in blocks, so
that a long text is always measured against the dictionaries and not against
its own beginning. Where the two best languages lie close together, the answer
is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import settled

UNKNOWN = "und"
PASSAGES = 512
PASSAGE_CHARS = 800
BLOCK_BYTES = 4096
LEVEL = 3
MIN_MARGIN = 0.01
BYTES_PER_NAT = 24.0
WORD = re.compile(r"[^\W\d_]+")


def language_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                          passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS,
                          seed: int = 5) -> dict[str, bytes]:
    """Raw dictionary text for each language of ``labelled``.

    The sample is bounded: ``passages`` texts of a language, chosen by a seeded
    hash, give one passage of up to ``passage_chars`` characters each, cut at a
    hashed place. Rows without text or language are left out.
    """
    text, mix = F.col(text_col), F.xxhash64(F.lit(seed), F.col(text_col))
    known = labelled.where(F.col(lang_col).isNotNull()).withColumn("lang", F.col(lang_col).cast("string"))
    _, rates, _ = settled(known.groupBy("lang").agg((F.lit(4.0 * passages) / F.count(F.lit(1))).alias("rate")))
    spare = F.greatest(F.length(text) - passage_chars, F.lit(0))
    # About four times the rows needed pass the hash, however many a language has; the lowest are taken.
    chosen = (known.where(F.length(text) > 0).select("lang", mix.alias("mix"), text.alias("text"), spare.alias("spare"))
              .join(rates, "lang").where(F.shiftrightunsigned("mix", 11) < F.col("rate") * float(1 << 53))
              .select("lang", "mix", F.substring("text", F.pmod("mix", F.col("spare") + 1).cast("int") + 1,
                                                 F.lit(passage_chars)).alias("passage")).distinct()
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("mix", "passage")))
              .where(F.col("place") <= passages))
    found: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r.lang, r.place)):
        found.setdefault(row.lang, []).append(row.passage)
    return {lang: letters("\n".join(texts)) for lang, texts in found.items()}


def letters(text: str) -> bytes:
    """Lower-case words of a text: case, digits and signs tell nothing of its language."""
    return " ".join(WORD.findall(text.lower())).encode("utf-8", "replace")


def encoded_sizes(data: bytes, encoders: list) -> np.ndarray:
    """Bytes that ``data`` takes with each encoder, in blocks."""
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return np.array([sum(len(e.compress(b)) for b in blocks) for e in encoders], dtype="float64")


def identify(dictionaries: dict[str, bytes], text: Column, min_margin: float = MIN_MARGIN) -> Column:
    """``struct<best, lang, margin, score>`` for a text column.

    ``best`` is the language with the smallest encoding (the first by name on
    ties); ``lang`` is the same, or ``und`` where it beats the next one by less
    than ``min_margin`` of its size. ``score`` (0 to 1) rises with the lead.
    Null texts and texts without a letter are ``und`` in both, with score 0, and
    so is everything if no language was learned.
    """
    langs = sorted(dictionaries)

    @F.pandas_udf("best string, lang string, margin double, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for lang in langs:
            held = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_checksum=False,
                                                     write_content_size=False, write_dict_id=False))
        for texts in batches:
            out = []
            for value in texts:
                if not langs or value is None or not any(map(str.isalpha, value)):
                    out.append((UNKNOWN, UNKNOWN, 0.0, 0.0))
                    continue
                sizes = encoded_sizes(letters(value), encoders)
                first = int(sizes.argmin())
                others = np.delete(sizes, first)
                margin = float((others.min() - sizes[first]) / others.min()) if len(others) else 1.0
                score = float(1 / np.exp((sizes[first] - sizes) / BYTES_PER_NAT).sum())
                out.append((langs[first], langs[first] if margin >= min_margin else UNKNOWN, margin, score))
            yield pd.DataFrame(out, columns=["best", "lang", "margin", "score"])

    return classify(text)
