"""Corpus jobs over a folder of tables: each reads its table whole and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm import centroids, license_texts, minhash, packing, passage_dedup, sentencepiece_scan, simhash, url_rules, vector_search, warc
from jobsift.llm.language_id import fit_languages
from jobsift.llm.storage import store
from jobsift.llm.text_quality import fit_quality
from jobsift.session import expose_package
from jobsift.tables import read_table

# Verdicts for hosts and the paths below them; the longest rule that fits a URL decides.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
GOOD = 0.3  # texts with at least this score are kept


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    expose_package(spark)
    return read_table(spark, tables_dir, name)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packing.pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(~held_out()).select("text", "lang"))
    return (docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled ones that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", url_rules.judge(spark, SITE_RULES, "url").alias("judged")).select("page_id", "judged.*")


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return passage_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def encode_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the very same text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_scan.encode(_table(spark, tables_dir, "documents"), model, verify=True)
    return coded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def compare_edited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike MinHash finds every document to an edited copy and to the next document."""
    return minhash.edit_likeness(_table(spark, tables_dir, "documents"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors in sixteen clusters, with a checksum of each cluster's centroid."""
    found = centroids.cluster(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or carries."""
    found = license_texts.scan_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
