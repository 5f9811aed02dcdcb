"""Approximate nearest neighbours by balanced posting lists.

Centroids are fitted on a bounded sample.  Each vector goes to the list of its
nearest centroid and, if it lies near a boundary, to those of others about as
near, found by a walk over an in-memory graph of the centroids.  A search reads
the nearest lists, more of them the more there are, but only those whose
distance is within a ratio of the nearest.  Long
lists are cut into blocks that are searched apart, so no task holds a whole
list however crowded it is.

Equal vectors are one entry with their smallest ids; no more of them can be
among the nearest.  Scores are exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import bounded_sample
from ledgerlens.session import ensure_checkpoint_dir

#: Vectors that the centroids are fitted on, vectors in a list on average, and the most centroids.
SAMPLE, LIST, CENTROIDS = 20_000, 100, 8_192
#: Most lists that hold one vector, and how much farther than the nearest those that hold it or are read may be.
COPIES, COPY_RATIO, PROBE_RATIO = 4, 1.1, 1.6
#: Vectors in the lists that a search reads however far they are: one beside a centroid has no use for ratios to its distance.
ENOUGH = 4 * LIST
#: Vectors of a list and searches in it that meet in one group.
BLOCK = 4_000


def lists_read(lists: int) -> int:
    """Most lists that a search reads: for random vectors of 64 numbers these hold over 0.9 of the nearest ones."""
    return max(64, int(4 * lists**0.5))


@dataclass
class CentroidGraph:
    """Unit centroids, and for each the numbers of its nearest ones."""

    centroids: np.ndarray
    near: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int, ratio: float, sizes: np.ndarray | None = None) -> list[np.ndarray]:
        """For each unit vector up to ``count`` near centroids, none farther than ``ratio`` times the nearest.

        With the ``sizes`` of their lists, farther ones too until these hold ``ENOUGH`` vectors.
        """
        n, k = len(vectors), len(self.centroids)
        width = min(k, max(count, 8))
        # The walk leads to a few nearest ones; for many, all are compared.
        entries = np.arange(k) if count >= 64 else np.linspace(0, k - 1, min(k, max(width, int(k**0.5)))).astype(int)
        score = vectors @ self.centroids[entries].T
        top = np.argsort(-score, axis=1)[:, :width]
        found, score = entries[top], np.take_along_axis(score, top, axis=1)
        going = np.arange(n if len(entries) < k else 0)
        while len(going):
            # Look at the neighbours of the best ones so far; stop where these bring nothing better.
            more = self.near[found[going, :8]].reshape(len(going), -1)
            close = np.einsum("nd,nmd->nm", vectors[going], self.centroids[more])
            all_, values = np.hstack([found[going], more]), np.hstack([score[going], close])
            order = np.argsort(all_, axis=1, kind="stable")
            all_, values = np.take_along_axis(all_, order, axis=1), np.take_along_axis(values, order, axis=1)
            values[:, 1:][all_[:, 1:] == all_[:, :-1]] = -np.inf
            top = np.argsort(-values, axis=1, kind="stable")[:, :width]
            new = np.take_along_axis(all_, top, axis=1)
            changed = (new != found[going]).any(axis=1)
            found[going], score[going] = new, np.take_along_axis(values, top, axis=1)
            going = going[changed]
        far = np.sqrt(np.maximum(0, 2 - 2 * score[:, :count]))
        found = found[:, :count]
        kept = far <= ratio * far[:, :1] + 1e-6
        if sizes is not None:
            kept |= np.cumsum(sizes[found], axis=1) - sizes[found] < ENOUGH
        return [own[own_kept] for own, own_kept in zip(found, kept, strict=True)]


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> CentroidGraph:
    """Spherical k-means on unit vectors; centroids that lose all vectors restart in the largest cluster."""
    rng = np.random.default_rng(3)
    count = max(1, min(count, len(sample)))
    centroids = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 2000 + 1)])
        sizes = np.bincount(own, minlength=count)
        order = np.argsort(own, kind="stable")
        filled = np.flatnonzero(sizes)
        centroids = centroids.copy()
        centroids[filled] = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[filled], axis=0)
        empty = np.flatnonzero(sizes == 0)
        centroids[empty] = sample[rng.choice(np.flatnonzero(own == sizes.argmax()), len(empty))]
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    near = np.concatenate(
        [np.argsort(-(part @ centroids.T), axis=1)[:, :12] for part in np.array_split(centroids, count // 1000 + 1)]
    )
    return CentroidGraph(centroids, near)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _search(left: pd.DataFrame, right: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` nearest entries of ``right`` for each search in ``left``, by cosine in double precision."""
    if not len(left) or not len(right):
        return pd.DataFrame({"query": [], "entry": [], "score": []})
    a, b = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (left, right))
    score = (a @ b.T) / np.linalg.norm(a, axis=1)[:, None] / np.linalg.norm(b, axis=1)
    entry = right["entry"].to_numpy()
    order = np.argsort(entry, kind="stable")
    top = order[np.argsort(-score[:, order], axis=1, kind="stable")[:, :keep]]
    return pd.DataFrame(
        {
            "query": np.repeat(left["entry"].to_numpy(), top.shape[1]),
            "entry": entry[top].ravel(),
            "score": np.take_along_axis(score, top, axis=1).ravel(),
        }
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 5
) -> DataFrame:
    """The ``count`` nearest other rows of each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, nearest
    first and ties by id.  Rows without an id, and vectors that are null, zero,
    not finite or not of the most common length, take no part.  Rows that
    repeat an id and vector count once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["length"]).distinct()
    place = Window.partitionBy("vector").orderBy("id")
    # The smallest ids of equal vectors: enough for a search that leaves out its own row.
    ids = rows.withColumn("place", F.row_number().over(place)).where(F.col("place") <= count + 1)
    entries = (
        ids.groupBy("vector").agg(F.min("id").alias("entry"), F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    )
    drawn = bounded_sample(entries, "entry", SAMPLE).select("vector").toPandas()["vector"]
    graph = fit_centroids(_units(np.stack(drawn.to_numpy())), min(CENTROIDS, entries.count() // LIST))
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    def lists(most: int, ratio: float, sizes: np.ndarray | None = None) -> Column:
        @F.pandas_udf("array<int>")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out: list[np.ndarray] = []
                for start in range(0, len(batch), 1000):
                    out += shared.value.nearest(_units(np.stack(batch.iloc[start : start + 1000].to_numpy())), most, ratio, sizes)
                yield pd.Series(out)

        return F.explode(run("vector"))

    posted = entries.select("entry", "vector", lists(COPIES, COPY_RATIO).alias("list")).checkpoint()
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in posted.groupBy("list").count().collect():  # at most one row for each centroid
        sizes[row["list"]] = row["count"]
    asked = rows.where("asks").select("id", "vector")
    near = lists(lists_read(len(sizes)), PROBE_RATIO, sizes).alias("list")
    searches = asked.groupBy("vector").agg(F.min("id").alias("entry")).select("entry", "vector", near)
    searches = searches.checkpoint()
    # At most one row for each centroid on either side.
    blocks = lambda table, name: table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    grid = F.broadcast(blocks(posted, "rows").join(blocks(searches, "columns"), "list"))
    dealt = lambda n: F.pmod(F.xxhash64("entry"), n).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = searches.join(grid, "list").select("entry", "vector", "list", dealt(F.col("columns")).alias("column"), spread("rows").alias("row"))
    right = posted.join(grid, "list").select("entry", "vector", "list", dealt(F.col("rows")).alias("row"), spread("columns").alias("column"))
    group = ["list", "row", "column"]
    found = (
        left.groupBy(*group)
        .cogroup(right.toDF("entry", "vector", *group).groupBy(*group))
        .applyInPandas(lambda a, b: _search(a, b, count + 1), "query long, entry long, score double")
        # A vector found in several lists can differ in its score's last digit.
        .groupBy("query", "entry")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
    answers = (
        found.join(entries.select("entry", "ids"), "entry")
        .groupBy("query")
        .agg(F.collect_list(F.struct((-F.col("score")).alias("far"), "ids")).alias("near"))
        .join(searches.select(F.col("entry").alias("query"), "vector").distinct(), "query")
        .select("vector", F.flatten(F.transform("near", lambda x: F.transform(x["ids"], lambda i: F.struct(x["far"].alias("far"), i.alias("id"))))).alias("near"))
    )
    return (
        asked.join(answers, "vector")
        .select("id", F.slice(F.array_sort(F.filter("near", lambda x: x["id"] != F.col("id"))), 1, count).alias("near"))
        .select(F.col("id").alias("query_id"), F.posexplode("near").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias(id_col), (-F.col("near.far")).alias("score"))
    )
