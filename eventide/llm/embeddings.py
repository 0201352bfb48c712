"""Near-duplicate embeddings by product quantisation.

Vectors of one label lie in inverted lists, one for each coarse centroid. What
is left of a vector beyond its centroid is coded by the nearest codeword in each
of several subspaces. A vector visits every list that can hold a near one: the
members of a list lie on its side of the plane between two centroids, so a list
is left out only where that plane is too far away. It estimates its distance to
the members from tables of codeword distances, and computes exact cosines for
those that may be near enough. The estimate allows for the coding error of the
member, so it never rejects a near vector, and no link is missed.

Equal vectors are searched once and counted as often as they occur. Long lists
are cut into blocks of members and of visitors, each pair of blocks a task's
work, and pairs are counted where they are found, not written out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import settled
from eventide.llm.components import connected_components
from eventide.llm.simhash import spanning_links
from eventide.session import materialize

MIN_COSINE = 0.93
SAMPLE_VECTORS = 16384
MOST_LISTS = 512
ROUNDING = 1e-6
SUBSPACES = 8
CODEWORDS = 64
BLOCK = 4096
CHUNK = 256


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ y.T + (y ** 2).sum(1)[None], 0)


def cluster(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centroids of ``x`` by Lloyd's rounds from a random start; empty clusters keep their place."""
    centers = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        near = squared_distances(x, centers).argmin(1)
        total = np.zeros_like(centers)
        np.add.at(total, near, x)
        n = np.bincount(near, minlength=len(centers))
        centers[n > 0] = total[n > 0] / n[n > 0, None]
    return centers


class Quantiser:
    """Coarse centroids and the codewords of the residuals, fitted on unit vectors."""

    def __init__(self, x: np.ndarray, lists: int, seed: int):
        rng = np.random.default_rng(seed)
        self.centers = cluster(x, lists, rng)
        rest = x - self.centers[squared_distances(x, self.centers).argmin(1)]
        self.parts = np.array_split(np.arange(x.shape[1]), min(SUBSPACES, x.shape[1]))
        self.words = [cluster(rest[:, p], CODEWORDS, rng, 8) for p in self.parts]

    def lists_within(self, x: np.ndarray, radius: float) -> list[np.ndarray]:
        """For every row the nearest list, then all lists before it in number that can have a member within ``radius``."""
        away = squared_distances(x, self.centers)
        home = away.argmin(1)
        beyond = away - away[np.arange(len(x)), home][:, None]
        apart = np.sqrt(squared_distances(self.centers, self.centers))[home]
        near = beyond <= 2 * apart * radius + ROUNDING
        return [np.append(h, np.flatnonzero(row[:h])).astype("int32") for h, row in zip(home, near)]

    def codes(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codeword of each subspace and the length of what the code misses."""
        rest = x - self.centers[home]
        codes = np.stack([squared_distances(rest[:, p], w).argmin(1) for p, w in zip(self.parts, self.words)], 1)
        missed = sum(((rest[:, p] - w[codes[:, i]]) ** 2).sum(1) for i, (p, w) in enumerate(zip(self.parts, self.words)))
        return codes, np.sqrt(missed)

    def estimates(self, x: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every row of ``x`` to the coded members of a list, by table lookup."""
        rest = x - self.centers[cell]
        return np.sqrt(sum(squared_distances(rest[:, p], w)[:, codes[:, i]]
                           for i, (p, w) in enumerate(zip(self.parts, self.words))))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype="float64") for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_quantisers(classes: DataFrame, seed: int) -> dict[int, Quantiser]:
    """A quantiser for each length of vectors, fitted on at most ``SAMPLE_VECTORS`` chosen by a seeded hash, in one task."""
    by_hash = Window.partitionBy("n").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    _, totals, _ = settled(classes.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("total")))
    sample = (classes.select("id", "vector", F.size("vector").alias("n"))
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE_VECTORS).join(totals, "n"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        from pyspark import cloudpickle
        lists = int(min(MOST_LISTS, max(8, frame["total"].iloc[0] ** 0.5)))
        model = Quantiser(unit_rows(frame.sort_values("id")["vector"]), lists, seed)
        return pd.DataFrame({"n": [frame["n"].iloc[0]], "model": [cloudpickle.dumps(model)]})

    from pyspark import cloudpickle
    return {row.n: cloudpickle.loads(bytes(row.model))
            for row in sample.groupBy("n").applyInPandas(fit, "n int, model binary").collect()}


def link_vectors(classes: DataFrame, quantisers: dict[int, Quantiser], min_cosine: float) -> DataFrame:
    """``id, links, other`` from each block that finds links of ``classes`` (``id, label, vector, copies``).

    ``links`` adds up to the number of vectors linked to one of the class;
    ``other`` is a smaller id connected with it, or null. Vectors of one label
    have one length.
    """
    radius = (2 - 2 * min_cosine) ** 0.5 + 1e-9

    @F.pandas_udf("array<int>")
    def near_lists(vectors: pd.Series) -> pd.Series:
        out = pd.Series(None, index=vectors.index, dtype=object)
        for n, same in vectors.groupby(vectors.map(len)):
            for start in range(0, len(same), BLOCK):
                part = same.iloc[start:start + BLOCK]
                out.loc[part.index] = pd.Series(quantisers[n].lists_within(unit_rows(part), radius), index=part.index)
        return out

    placed = materialize(classes.withColumn("lists", near_lists("vector")))
    visits = placed.select("*", F.explode("lists").alias("cell"))
    at_home = F.col("lists")[0] == F.col("cell")
    sizes = visits.groupBy("label", "cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("visitor_blocks"),
        F.ceil(F.count(F.when(at_home, 1)) / BLOCK).cast("int").alias("member_blocks"))
    _, sizes, _ = settled(sizes.where("member_blocks > 0"))

    def dealt(rows: DataFrame, own: str, others: str, member: bool) -> DataFrame:
        """Every row in one block of its kind, once for each block of the other kind."""
        mine = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{others}_blocks") - 1))
        return rows.join(sizes, ["label", "cell"]).select(
            "label", "cell", mine.alias(own), every.alias(others), "id", "vector", "copies",
            (F.col("lists")[0] == F.col("cell")).alias("at_home"), F.lit(member).alias("is_member")).select(
            "label", "cell", "member", "visitor", "id", "vector", "copies", "at_home", "is_member")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        members, visitors = frame[frame["is_member"]], frame[~frame["is_member"]]
        if members.empty or visitors.empty:
            return pd.DataFrame({"id": [], "links": [], "other": []})
        cell = int(frame["cell"].iloc[0])
        x, x_ids, x_copies = unit_rows(members["vector"]), members["id"].to_numpy(), members["copies"].to_numpy()
        quantiser = quantisers[x.shape[1]]
        codes, missed = quantiser.codes(x, np.full(len(x), cell))
        out = []
        for start in range(0, len(visitors), CHUNK):
            part = visitors.iloc[start:start + CHUNK]
            v, v_ids, v_copies = unit_rows(part["vector"]), part["id"].to_numpy(), part["copies"].to_numpy()
            v_at_home = part["at_home"].to_numpy(dtype=bool)
            maybe = quantiser.estimates(v, cell, codes) <= radius + missed[None] + 1e-6
            rows, cols = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
            near = maybe[np.ix_(rows, cols)] & (v[rows] @ x[cols].T >= min_cosine)
            i, j = np.nonzero(near)
            i, j = rows[i], cols[j]
            # Only lists of lower number are visited, so two vectors meet twice only in the list that both are in.
            once = ~v_at_home[i] | (v_ids[i] < x_ids[j])
            i, j = i[once], j[once]
            if len(i):
                ids, place = np.unique(np.concatenate([v_ids[i], x_ids[j]]), return_inverse=True)
                links = np.bincount(place, np.concatenate([x_copies[j], v_copies[i]])).astype("int64")
                out.append(pd.DataFrame({"id": ids, "links": links, "other": ids}))
                a, b = spanning_links(ids, place[:len(i)], place[len(i):])
                out.append(pd.DataFrame({"id": a, "links": 0, "other": b}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "other": []})

    blocks = dealt(visits.where(at_home), "member", "visitor", True).unionByName(
        dealt(visits, "visitor", "member", False))
    return blocks.groupBy("label", "cell", "member", "visitor").applyInPandas(search, "id long, links long, other long")


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, seed: int = 7,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` of every vector.

    Vectors of equal label are linked where their cosine is ``min_cosine`` or
    more. ``component_id`` is the smallest id that links reach. Without a label,
    and if a vector is null, empty, zero, or holds a null or a number that is not
    finite, it is linked with nothing. Vectors are compared with others of their
    length. Ids are whole numbers, unique and not null. An empty table gives an empty table;
    other columns are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.col(label_col).isNotNull() & vector.isNotNull()
             & F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)), F.lit(False))
             & F.coalesce(F.exists(vector, lambda v: v != 0), F.lit(False)))
    usable = rows.where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.concat_ws(" ", F.size(vector_col), F.col(label_col)).alias("label"),
        F.col(vector_col).alias("vector"))
    alone = rows.select(F.col(id_col).cast("long").alias("id"))
    usable = usable.withColumn(
        "same", F.struct("label", F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(seed), "vector").alias("g")))
    classes = materialize(usable.groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("label", F.col("same.label")))

    found = materialize(link_vectors(classes.drop("same"), fit_quantisers(classes, seed), min_cosine))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = (classes.select("same", "id", "copies").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = usable.select("id", "same").join(named, "same").select("id", "n_links", "component_id")
    return alone.join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
