"""Named jobs that plan a run from search profiles and the settings row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import urls
from jobsift.operators import profiles as PR
from jobsift.sinks import tables as sinks
from jobsift.sources.profile_files import read_profiles as parse_files
from jobsift.tables import Tables


def read_profiles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the candidate entries of the YAML files in ``folder``; the number of bad files goes to ``<path>_counts``."""
    bad = Observation("profiles")
    return sinks.write_counted(parse_files(spark, folder, bad), "profiles", bad, path)


def active_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates whose extraction flag is on."""
    return PR.active_profiles(Tables(spark, base_dir).profiles).select("candidate_id", "name")


def _resolved(spark, base_dir):
    t = Tables(spark, base_dir)
    return PR.resolve_profiles(t.profiles, t.settings_row())


def resolve_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile with keywords, locations, radius, timespan and caps filled in."""
    return _resolved(spark, base_dir)


def _grid(spark, base_dir):
    return PR.search_grid(PR.active_profiles(_resolved(spark, base_dir)))


def search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword x location searches of every active candidate, numbered in run order."""
    grid = _grid(spark, base_dir).select(*PR.GRID_KEY, "keyword", "location")
    return PR.number_searches(grid, PR.GRID_KEY, "search_order").select(
        "candidate_id", F.col("keyword_pos").cast("int"), F.col("location_pos").cast("int"),
        "keyword", "location", "search_order")


def expand_radii(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid searches times the radius buckets each one runs."""
    return PR.expand_radii(_grid(spark, base_dir)).select(
        "candidate_id", F.col("keyword_pos").cast("int"), F.col("location_pos").cast("int"),
        F.col("bucket_pos").cast("int"), "keyword", "location", F.col("radius").cast("int"))


def with_search_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid searches with the postal code each reports."""
    return PR.with_search_zip(_grid(spark, base_dir)).select(
        "candidate_id", F.col("keyword_pos").cast("int"), F.col("location_pos").cast("int"),
        "location", "zipcode")


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request URL of every executed search and page start."""
    t = Tables(spark, base_dir)
    return PR.search_requests(t.searches, t.settings_row().get("search_timespan"))


def search_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active candidate's keyword, location and radius search with code and first URL."""
    rows = PR.with_search_zip(PR.expand_radii(_grid(spark, base_dir)))
    rows = rows.withColumn("url", urls.search_url(
        F.col("keyword"), F.col("location"), F.col("timespan"), F.lit(0),
        F.lit(None).cast("array<int>"), F.col("radius")))
    key = [*PR.GRID_KEY, "bucket_pos"]
    rows = rows.select(*key, "keyword", "location", "radius", "zipcode", "url", "location_cap", "search_cap")
    return PR.number_searches(rows, key, "plan_order").select(
        "candidate_id", F.col("keyword_pos").cast("int"), F.col("location_pos").cast("int"),
        F.col("bucket_pos").cast("int"), "keyword", "location", F.col("radius").cast("int"),
        "zipcode", "url", "plan_order", "location_cap", "search_cap")


def sample_searches(spark: SparkSession, base_dir: str, n: int = 501, seed: int = 7) -> DataFrame:
    """Up to n distinct keyword and location pairs in seeded random order."""
    return PR.sample_pairs(_grid(spark, base_dir), n, seed)
