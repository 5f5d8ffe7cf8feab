"""Named jobs over saved candidate API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.operators import candidates as CD, identities, profiles as PR
from jobsift.sinks import tables as sinks
from jobsift.sources.feed import read_candidate_feed as split_feed
from jobsift.tables import Tables


def read_candidate_feed(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write one row per candidate record of the accepted responses (record as VARIANT).

    How many responses were rejected, by reason, is written to ``<path>_counts``.
    """
    rejected = Observation("candidate_feed")
    return sinks.write_counted(split_feed(Tables(spark, base_dir).candidate_feed, rejected), "candidate_feed", rejected, path)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_feed(Tables(spark, base_dir).candidate_feed)


def normalize_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed records as search profiles."""
    return CD.normalize_candidates(_records(spark, base_dir)).select(
        "response_id", "position", "candidate_id", "name", "username", "keywords", "locations",
        "run_extract_jobs")


def sync_from_records(records: DataFrame) -> DataFrame:
    """Cache rows (with the stored-flag marker) from feed records."""
    return CD.candidate_sync(CD.cache_rows(records))


def candidate_sync(spark: SparkSession, base_dir: str, cache_path: str | None = None,
                   flags_path: str | None = None) -> DataFrame:
    """Write the candidate cache and the enable-flag table; returns the cache as read back."""
    synced = sync_from_records(_records(spark, base_dir))
    cache = sinks.write_snapshot(synced.select(*CD.CACHE_COLUMNS), "candidates", cache_path)
    sinks.write_snapshot(CD.flag_rows(synced), "candidate_flags", flags_path)
    return cache


def feed_search_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches straight from the feed: latest enabled record per candidate, expanded."""
    t = Tables(spark, base_dir)
    settings = t.settings_row()
    radius = settings.get("distance_miles")
    radius = rules.DEFAULT_RADIUS if radius is None else radius
    buckets = settings.get("distance_buckets")
    buckets = rules.DEFAULT_BUCKETS if buckets is None else buckets
    recs = CD.normalize_candidates(split_feed(t.candidate_feed)).filter(
        F.coalesce(F.col("run_extract_jobs"), F.lit(False)))
    latest = (recs.groupBy("candidate_id")
              .agg(F.max_by(F.struct("keywords", "locations"),
                            F.struct("fetched_at", "response_id", "position")).alias("w"))
              .select("candidate_id", "w.*"))
    grid = PR.search_grid(latest).withColumns({
        "max_radius": F.lit(int(radius)),
        "buckets": F.array(*[F.lit(int(b)) for b in buckets])})
    return PR.expand_radii(grid).select(
        "candidate_id", F.col("keyword_pos").cast("int"), F.col("location_pos").cast("int"),
        F.col("bucket_pos").cast("int"), "keyword", "location", F.col("radius").cast("int"))


def profile_history(spark: SparkSession, base_dir: str, stored: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Every version of each candidate's search profile, written as a new snapshot.

    ``stored`` is the snapshot of an earlier call, which the responses fetched
    since then extend.
    """
    versions = CD.profile_versions(_records(spark, base_dir), stored)
    return sinks.write_snapshot(versions, "profile_history", path)


def candidate_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The persons behind the feed's records, whose ids may be missing, change or disagree."""
    return identities.candidate_identities(_records(spark, base_dir))
