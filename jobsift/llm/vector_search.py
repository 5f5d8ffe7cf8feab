"""Nearest vectors by counting collisions along random lines.

All vectors are projected onto random lines, and each line keeps them sorted.
A query looks at a window around its own place on every line.  A vector that
lies in many of the windows is probably near; if too few do, all windows grow
and counting goes on.  Vectors that collide often enough are compared with the
query exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = 128
RUNS = 256  # into which each line is cut
NEEDED = 0.58  # share of the lines on which a vector must collide
FIRST = 1.0  # half a window, in the length of the vectors
GROWTH = 1.1  # of the windows from one round to the next
VERIFIED = 0.12  # share of a block that is compared at least


def usable(vector: str | Column) -> Column:
    """Whether a vector takes part: not null, not zero, and all of its numbers finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class LineIndex:
    """The vectors of one block, sorted along each line and cut there into equal runs.

    A window that grows takes in the next runs on both sides, so nothing is
    hashed anew.  The largest inner product belongs to the nearest vector once
    all vectors have the same length, so a further component makes up what a
    vector lacks to the longest one.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        longest = squares.max()
        filled = np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))]) / math.sqrt(longest)
        self.lines = np.random.default_rng(5).normal(size=(filled.shape[1], LINES))
        places = np.ascontiguousarray((filled @ self.lines).T)
        order = np.argsort(places, axis=1)
        self.runs = np.empty(places.shape, np.uint8)
        np.put_along_axis(self.runs, order, (np.arange(len(vectors)) * RUNS // len(vectors)).astype(np.uint8)[None], axis=1)
        # Where each line's runs begin, but for the first.
        self.begins = np.take_along_axis(places, order, axis=1)[:, -(-np.arange(1, RUNS) * len(vectors) // RUNS) % len(vectors)]

    def near(self, query: np.ndarray, k: int) -> np.ndarray:
        """The candidates for the ``k`` nearest: at least ``k``, or the whole block if it is smaller."""
        n = len(self.vectors)
        enough = min(n, max(4 * k, math.ceil(VERIFIED * n)))
        centres = np.append(query / np.linalg.norm(query), 0) @ self.lines
        width = FIRST
        while True:
            first, last = ((self.begins <= (centres + side * width)[:, None]).sum(axis=1).astype(np.uint8)[:, None] for side in (-1, 1))
            # Unsigned numbers wrap around, so one comparison tells whether a run is from first to last.
            collisions = np.add.reduce((self.runs - first <= last - first).view(np.uint8), axis=0, dtype=np.uint8)
            found = np.flatnonzero(collisions >= NEEDED * LINES)
            if len(found) >= enough:
                return found
            width *= GROWTH


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 16_384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without the query itself.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner
    product; ties go to the smaller ``vec_id``.  Vectors that are null, zero
    or not finite take no part, nor do rows that have another number of
    components than most others in their block.  Rows that share a ``vec_id``
    count once.  Each block of vectors meets each block of queries in a task
    of its own, which passes on its ``k`` best.
    """
    def blocks(rows: DataFrame) -> tuple[DataFrame, int]:
        rows = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).filter(F.col("vec_id").isNotNull() & usable("embedding")).dropDuplicates(["vec_id"])
        n = max(1, math.ceil(rows.count() / block_rows))
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n))), n

    (data, data_blocks), (asked, query_blocks) = blocks(vectors), blocks(queries)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    data = data.withColumn("queries", every(query_blocks))
    asked = asked.withColumnRenamed("block", "queries").withColumn("block", every(data_blocks))

    def search(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        made = []
        if len(block) and len(some):
            size = block["embedding"].map(len).mode()[0]
            block, some = (x[x["embedding"].map(len) == size].sort_values("vec_id") for x in (block, some))
            ids = block["vec_id"].to_numpy(np.int64)
            index = LineIndex(np.stack(block["embedding"].to_list()))
            for query_id, query in zip(some["vec_id"], some["embedding"], strict=True):
                found = index.near(query, k + 1)
                found = found[ids[found] != query_id]
                scores = index.vectors[found] @ query
                best = np.lexsort((ids[found], -scores))[:k]
                made.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(made) if made else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = data.groupBy("block", "queries").cogroup(asked.groupBy("block", "queries")).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", "x.score"))
