"""Toxicity score of a text: a linear classifier on character n-grams.

A feature is the presence of a character n-gram (hashed, of the lower-cased
text). It is scaled by its naive Bayes log-count ratio, the logarithm of
how much more often it occurs in toxic than in other labelled texts, and a
logistic regression weighs the scaled features. N-grams that are about as
common in both kinds of text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (3, 4, 5)
HASH_BITS = 18
SAMPLE_PER_CLASS = 3000
SMOOTHING = 1.0
MIN_RATIO = 1.5
RIDGE = 1e-6
STEPS = 200


def present_ngrams(text: str | None, scratch: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of a text. ``scratch`` has a place for each hash value."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    found, rolling = [], data
    for n in range(2, max(ORDERS) + 1):
        if len(data) < n:
            break
        rolling = rolling[:-1] * np.uint32(0x9E3779B1) + data[n - 1:]
        if n in ORDERS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
            found.append(mixed >> np.uint32(32 - HASH_BITS))
    if not found:
        return np.empty(0, dtype=np.uint32)
    slots = np.concatenate(found)
    order = np.arange(len(slots), dtype=np.int32)
    scratch[slots] = order  # the last of equal values stays
    return slots[scratch[slots] == order]


def fit_weights(texts: list[str | None], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each hashed n-gram and the intercept, learned from labelled texts."""
    scratch = np.zeros(1 << HASH_BITS, dtype=np.int32)
    rows = [present_ngrams(t, scratch) for t in texts]
    slots = np.concatenate(rows).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    y = toxic.astype("float64")

    size = 1 << HASH_BITS
    seen = [np.bincount(slots[y[owner] == k], minlength=size) + SMOOTHING for k in (0, 1)]
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    ratio[np.abs(ratio) < MIN_RATIO] = 0  # as common in both: no evidence, and most of the n-grams
    length = np.sqrt(np.maximum(np.bincount(owner, minlength=len(rows)), 1))
    told = ratio[slots] != 0
    slots, owner = slots[told], owner[told]
    values = ratio[slots] / length[owner]

    # Accelerated gradient descent on the ridge-penalised logistic loss, classes weighed alike.
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    direction, steepest = np.ones(size) / np.sqrt(size), 0.0
    for _ in range(10):
        direction = np.bincount(slots, values * (share * np.bincount(owner, values * direction[slots], len(rows)))[owner],
                                size)
        steepest = np.linalg.norm(direction)
        direction /= steepest or 1.0
    rate = 1 / (steepest / 4 + RIDGE + 0.25)
    w, ahead, bias, bias_ahead = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(STEPS):
        score = np.bincount(owner, values * ahead[slots], len(rows)) + bias_ahead
        error = share * (1 / (1 + np.exp(-score)) - y)
        new = ahead - rate * (np.bincount(slots, values * error[owner], size) + RIDGE * ahead)
        new_bias = bias_ahead - rate * error.sum()
        push = step / (step + 3)
        ahead, bias_ahead = new + push * (new - w), new_bias + push * (new_bias - bias)
        w, bias = new, new_bias
    return (w * ratio).astype("float32"), float(bias)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS, seed: int = 3) -> tuple[np.ndarray, float]:
    """Learn the classifier from ``docs`` with a 0/1 label in ``labels``.

    The sample is bounded: ``per_class`` rows of each label at most, chosen by a
    seeded hash of the id. Rows without a label are left out. Without rows of
    both labels the classifier knows nothing and scores every text 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    mix = F.xxhash64(F.lit(seed), F.col("id"))
    sample = known.where("toxic = 0").orderBy(mix, "id").limit(per_class).unionByName(
        known.where("toxic = 1").orderBy(mix, "id").limit(per_class))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").withColumn(
        "model", F.lit("toxicity"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id")
        if frame["toxic"].nunique() < 2:
            return pd.DataFrame({"weights": [b""], "bias": [0.0]})
        weights, bias = fit_weights(frame["text"].tolist(), frame["toxic"].to_numpy())
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    learned = rows.groupBy("model").applyInPandas(fit, "weights binary, bias double").collect()
    if not learned or not learned[0].weights:
        return np.zeros(1 << HASH_BITS, dtype="float32"), 0.0
    return np.frombuffer(bytes(learned[0].weights), dtype="float32"), learned[0].bias


def toxicity(model: tuple[np.ndarray, float], text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic, from its whole length.

    Null and empty texts have no features and get the score of the intercept.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scratch = np.zeros(1 << HASH_BITS, dtype=np.int32)
        for texts in batches:
            out = np.empty(len(texts))
            for i, value in enumerate(texts):
                slots = present_ngrams(value, scratch)
                out[i] = bias + (weights[slots].sum(dtype="float64") / np.sqrt(len(slots)) if len(slots) else 0)
            yield pd.Series(1 / (1 + np.exp(-out)))

    return score(text)
