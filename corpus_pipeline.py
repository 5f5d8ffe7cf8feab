"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written to the
session's shared folder before the next one reads it.  All stages but the last
return the columns of ``documents``.

Null, empty and letterless texts go with the first stage.  Rows that share a
``doc_id`` count as one document, of which the near-duplicate stage keeps one row.
Rows without a ``doc_id`` are only judged for language and quality, and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import packing, passage_dedup, simhash
from jobsift.llm.jobs import GOOD, held_out
from jobsift.llm.language_id import UNKNOWN, fit_languages
from jobsift.llm.storage import store
from jobsift.llm.text_quality import fit_quality
from jobsift.session import expose_package
from jobsift.tables import read_table

# Texts whose letters fit no language better than this are rejected: random letters reach about 0.1.
LEAST_LIKENESS = 0.15
SHORT = 80  # characters below which the limit falls, since a few words say little


def least_likeness() -> Column:
    return F.lit(0.02) + (LEAST_LIKENESS - 0.02) * F.least(F.length("text") / SHORT, F.lit(1.0))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that are null, have no letters or resemble none of the languages in ``lang``."""
    expose_package(spark)
    model = fit_languages(docs.filter(~held_out()).select("text", "lang"))
    found = docs.withColumn("_found", model.column("text"))
    return found.filter((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= least_likeness())).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the quality model, learned from ``labels``, rates below the limit."""
    expose_package(spark)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels").filter(~held_out()))
    return docs.withColumn("_score", model.column("text")).filter(F.col("_score") >= GOOD).select(*docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages that an earlier document has, and documents of which nothing stays; ``n_chars`` follows the text."""
    kept = passage_dedup.remove_repeated_passages(docs).filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest ``doc_id`` of each group of near duplicates, and one row of it."""
    expose_package(spark)
    others = store(simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct(), "near_copies")
    kept = docs.join(others, "doc_id", "left_anti")
    # Only repeated rows are shuffled to find one of each.
    repeated = store(kept.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated_ids")
    one = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, each piece with its place in a training sequence."""
    expose_package(spark)
    # The ids travel with the pieces, so shards are half as large as without them.
    return packing.pack(store(packing.token_pieces(docs, os.environ["TOKENIZER_DIR"]), "pieces"), shard_rows=8_192)


STAGES = [
    ("language ID", keep_known_languages),
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_passages),
    ("SimHash near-dedup", keep_one_of_each),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
