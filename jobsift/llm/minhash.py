"""MinHash fingerprints: how alike two texts are, told from a few numbers each.

Universal hash functions permute the hashes of a text's word shingles, and the
fingerprint keeps the smallest value of each permutation.  The share of places
in which two fingerprints agree estimates the share of shingles that the texts
have in common (Jaccard similarity).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store

PERMUTATIONS = 128
BANDS = 32
_AT_ONCE = 2048  # shingles that are permuted together
_LOWEST = -(2**63)

_random = np.random.default_rng(23)
_FACTORS = _random.integers(0, 2**63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str | None, words: int = 5) -> np.ndarray:
    """A 32-bit hash for each run of ``words`` words, repeats included; fewer words are one run.

    Words end at ASCII white space and A to Z count as lower case.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = max(1, len(parts) - words + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(words, len(parts))):
        runs = (runs ^ hashes[i:i + n]) * _PLACE
        runs ^= runs >> np.uint64(29)
    return runs >> np.uint64(32)


def signature(text: str | None, words: int = 5) -> np.ndarray:
    """Sixteen bits of each permutation's smallest value; texts without words share one signature."""
    hashes = shingle_hashes(text, words)
    least = np.full(PERMUTATIONS, 2**32 - 1, np.uint64)
    for i in range(0, len(hashes), _AT_ONCE):
        permuted = _FACTORS[:, None] * hashes[None, i:i + _AT_ONCE] + _SHIFTS[:, None]
        np.minimum(least, permuted.min(axis=1) >> np.uint64(32), out=least)
    return least.astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.mean(a == b))


def fingerprint(text: str | Column, words: int = 5) -> Column:
    """The signature as bytes."""
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t, words).tobytes() for t in texts], dtype="object")

    return of(text)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Pairs of texts of ``docs`` (doc_id, text) that share at least ``similarity`` of their shingles.

    Texts with the same set of shingles form a class, named by its smallest
    ``doc_id``.  Returns ``left`` and ``right``, the names of two classes, and
    their exact ``jaccard``; and for every member of a class of several a row
    with its ``doc_id`` as ``right`` and ``jaccard`` 1.  Candidates agree in a
    whole band of the signature: fewer than one pair in a million is missed at a
    similarity of 0.8, but about one in eight at 0.5.  Null texts and those
    without words are alike.
    """
    @F.pandas_udf("array<bigint>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingle_hashes(t, words)).astype(np.int64) for t in texts], dtype="object")

    size = 2 * PERMUTATIONS // BANDS
    prints = store(docs.select("doc_id", shingles("text").alias("shingles"), fingerprint("text", words).alias("print"))
                   .withColumn("same", F.xxhash64("shingles")), "signatures")
    classes = prints.groupBy("same").agg(F.min("doc_id").alias("class"))
    members = prints.select("doc_id", "same").join(classes, "same").filter(F.col("doc_id") != F.col("class"))
    heads = store(prints.join(classes, "same").filter(F.col("doc_id") == F.col("class"))
                  .groupBy("class").agg(F.first("shingles").alias("shingles"), F.first("print").alias("print")), "classes")
    bands = store(heads.select("class", F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.substring("print", i * size + 1, size).alias("value"))
                                                            for i in range(BANDS)])).alias("key")), "bands")
    pairs = (bands.withColumnRenamed("class", "left").join(bands.withColumnRenamed("class", "right"), "key")
             .filter("left < right").select("left", "right").distinct())
    shared = F.size(F.array_intersect("a", "b"))
    verified = (pairs.join(heads.select(F.col("class").alias("left"), F.col("shingles").alias("a")), "left")
                .join(heads.select(F.col("class").alias("right"), F.col("shingles").alias("b")), "right")
                .withColumn("jaccard", F.coalesce(F.try_divide(shared, F.size("a") + F.size("b") - shared), F.lit(1.0))))
    return (verified.filter(F.col("jaccard") >= similarity).select("left", "right", "jaccard")
            .union(members.select(F.col("class").alias("left"), F.col("doc_id").alias("right"), F.lit(1.0))))


def with_next_text(docs: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(doc_id, text, next_text)`` for every row, the next one in descending ``doc_id``; after the last comes the first.

    Each text is shuffled once, into ranges of ids.  A range also gets the row
    that follows its last one.  Rows without a ``doc_id`` come last, rows that
    share one in the order of their texts.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LOWEST)).alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(docs.approxQuantile("place", [i / parts for i in range(1, parts)], 0.1 / parts)) if parts > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(np.float64)).astype(np.int32))

    ranges = docs.select("place", range_of("place").alias("range"))
    tops = {r["range"]: r["top"] for r in ranges.groupBy("range").agg(F.max("place").alias("top")).collect()}
    order = sorted(tops)
    guests = [F.struct(F.lit(order[i]).alias("range"), F.lit(tops[order[i - 1]]).alias("top")) for i in range(len(order))]
    if not guests:
        return docs.sparkSession.createDataFrame([], schema)
    follows = F.transform(F.filter(F.array(*guests), lambda g: g["top"] == F.col("place")), lambda g: F.struct(g["range"].alias("range"), F.lit(True).alias("guest")))
    is_top = F.col("place").isin(list(tops.values()))
    own = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")))
    dealt = (docs.withColumn("range", range_of("place"))
             .select("doc_id", "place", "text", F.explode(F.when(is_top, F.concat(own, follows)).otherwise(own)).alias("to"))
             .select("doc_id", "place", "text", "to.range", "to.guest")
             .repartitionById(len(bounds) + 1, "range").sortWithinPartitions("guest", F.desc("place"), "text"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, done = None, False
        for rows in batches:
            made = []
            for doc_id, text, guest in zip(rows["doc_id"], rows["text"], rows["guest"], strict=True):
                if held is not None and not done:
                    made.append(compare(*held, text))
                held, done = (doc_id, text), done or guest
            yield pd.DataFrame(made, columns=names)

    names = [c.strip().split()[0] for c in schema.split(",")]
    # As text, since pandas makes floating point of integers beside a null.
    made = dealt.select(F.col("doc_id").cast("string"), "text", "guest").mapInPandas(compared, schema.replace("doc_id bigint", "doc_id string"))
    return made.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are told to be.

    The edited copy ends in the beginning of the next document instead of its
    own last third.  Null texts count as empty.
    """
    def compare(doc_id, text: str, following: str) -> tuple:
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        own, other, after = signature(text), signature(edited), signature(following)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own.tobytes().hex(),
                other.tobytes().hex(), likeness(own, other), likeness(own, after))

    return with_next_text(docs, compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
