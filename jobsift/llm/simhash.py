"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into segments.  If two fingerprints differ in few bits,
then in at least one segment they differ in very few, so looking up every
value within that small distance of each segment finds all pairs.  The pairs
found are verified on the whole fingerprint.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.components import components
from jobsift.llm.storage import store

BITS = 64
_AT_ONCE = 1 << 16  # shingles of a long text that are counted together


def simhash(text: str | None, words: int = 4) -> int:
    """The fingerprint as a signed 64-bit integer.

    A bit is 1 if it is set in over half the hashes of the text's shingles of
    ``words`` words, repeats included.  Words end at ASCII white space, A to Z
    count as lower case.  Fewer words are one shingle; no words give 0.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, _AT_ONCE):
        shingles = [joined[a:b] for a, b in zip(starts[i:i + _AT_ONCE].tolist(), ends[i:i + _AT_ONCE].tolist(), strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, words: int = 4) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def segments(rows: int, distance: int) -> list[tuple[int, int, int]]:
    """First bit, width and radius of each segment, the cheapest choice for ``rows`` fingerprints.

    The radii add up to ``distance - segments + 1``; if no segment were within
    its radius, the fingerprints would differ in more than ``distance`` bits.
    """
    best: tuple[float, list[tuple[int, int, int]]] = (float("inf"), [])
    for n in range(1, distance + 2):
        even, more = divmod(distance - n + 1, n)
        radii = [even + (i < more) for i in range(n)]
        # A segment with a larger radius is looked up more often, so it gets more bits.
        extra = [log2(sum(comb(BITS // n, r) for r in range(radius + 1))) for radius in radii]
        widths = [max(1, round((BITS - sum(extra)) / n + x)) for x in extra]
        widths[-1] += BITS - sum(widths)
        values = [sum(comb(w, r) for r in range(radius + 1)) for w, radius in zip(widths, radii, strict=True)]
        cost = sum(v * (1 + rows / 2**w / 50) for v, w in zip(values, widths, strict=True))
        if cost < best[0]:
            best = cost, [(sum(widths[:i]), widths[i], radii[i]) for i in range(n)]
    return best[1]


def _keys(cut: list[tuple[int, int, int]], ball: bool) -> Column:
    """Each segment's number and value, or with ``ball`` all values within its radius."""
    keys = []
    for number, (start, width, radius) in enumerate(cut):
        value = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))
        flips = [sum(1 << bit for bit in bits) for r in range(radius * ball + 1) for bits in combinations(range(width), r)]
        flips = [x - (1 << BITS) if x >= 1 << (BITS - 1) else x for x in flips]
        keys += [F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(F.lit(flip)).cast("bigint").alias("value")) for flip in flips]
    return F.explode(F.array(*keys)).alias("key")


def _differ(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def group_fingerprints(fingerprints: DataFrame, distance: int = 4) -> DataFrame:
    """``fp`` and ``class_fp``, equal for all that chains of links within ``distance`` bits connect.

    ``fingerprints`` has distinct values in ``fp``.  Each one is first
    compared with one representative of every segment value it has.  That
    ties most of a large group of copies together, and the full search
    then returns only pairs that aren't tied yet.
    """
    fingerprints = fingerprints.select("fp")
    cut = segments(fingerprints.count(), distance)
    table = store(fingerprints.select("fp", _keys(cut, ball=False)), "segment_values")
    near = (table.join(table.groupBy("key").agg(F.min("fp").alias("other"), F.count("*").alias("n")).filter("n > 1"), "key")
            .filter((F.col("fp") != F.col("other")) & (_differ("fp", "other") <= distance)))
    tied = components(near.select(F.col("fp").alias("a"), F.col("other").alias("b")))

    def with_class(rows: DataFrame, classes: DataFrame, of: str) -> DataFrame:
        return (rows.join(classes.withColumnRenamed("node", of), of, "left")
                .withColumn("class_fp", F.coalesce("component", of)).drop("component"))

    first = store(with_class(fingerprints, tied, "fp"), "tied_fingerprints")
    a = first.select(F.col("fp").alias("a"), F.col("class_fp").alias("class_a"), _keys(cut, ball=True))
    b = first.select(F.col("fp").alias("b"), F.col("class_fp").alias("class_b"), _keys(cut, ball=False))
    links = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (F.col("class_a") != F.col("class_b")) & (_differ("a", "b") <= distance))
    joined = components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    return with_class(first.withColumnRenamed("class_fp", "tied"), joined, "tied").select("fp", "class_fp")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` of the group, for each row of ``docs``.

    Texts belong to a group if a chain of fingerprints, each within
    ``distance`` bits of the next, connects them.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows stay.
    """
    prints = store(docs.select("doc_id", fingerprint("text", words).alias("fp")), "fingerprints")
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    classes = store(group_fingerprints(distinct, distance).join(distinct, "fp"), "fingerprint_classes")
    least = classes.groupBy("class_fp").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(least, "class_fp").select("fp", "component_id"), "fp", "left").select("doc_id", "fp", "component_id")
