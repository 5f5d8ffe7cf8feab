"""Search profiles to the run's searches: defaults, enable flag, grid, radii, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import places, urls
from jobsift.operators.ordering import global_index

GRID_KEY = ["candidate_id", "keyword_pos", "location_pos"]


def _int_list(values):
    return F.array(*[F.lit(int(v)) for v in values]).cast("array<int>")


def _str_list(values):
    return F.array(*[F.lit(str(v)) for v in values]).cast("array<string>")


def active_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles whose extraction flag is true; a missing flag means disabled."""
    return profiles.filter(F.coalesce(F.col("run_extract_jobs"), F.lit(False)))


def resolve_profiles(profiles: DataFrame, settings: dict) -> DataFrame:
    """Fill keywords, locations, radius, timespan code and caps from the settings row."""
    def nonempty(c):
        return F.coalesce(F.size(c) > 0, F.lit(False))

    default_kw = settings.get("default_keywords") or []
    default_loc = settings.get("default_location")
    default_loc = rules.DEFAULT_LOCATION if default_loc is None else default_loc
    radius = settings.get("distance_miles")
    radius = rules.DEFAULT_RADIUS if radius is None else radius
    span = settings.get("search_timespan")
    span = rules.DEFAULT_TIMESPAN if span is None else span
    loc_cap = settings.get("jobs_per_location_limit")
    search_cap = settings.get("total_run_limit")
    buckets = settings.get("distance_buckets")
    buckets = rules.DEFAULT_BUCKETS if buckets is None else buckets

    dist = F.col("distance_miles")
    return profiles.select(
        "candidate_id",
        F.when(nonempty(F.col("keywords")), F.col("keywords")).otherwise(_str_list(default_kw)).alias("keywords"),
        F.when(nonempty(F.col("locations")), F.col("locations"))
        .otherwise(_str_list([default_loc])).alias("locations"),
        F.when(dist.isNotNull() & (dist != 0), dist).otherwise(F.lit(int(radius))).cast("int").alias("max_radius"),
        urls.timespan_code(F.lit(span)).alias("timespan"),
        F.lit(rules.DEFAULT_LOCATION_CAP if loc_cap is None else int(loc_cap)).cast("int").alias("location_cap"),
        F.lit(rules.DEFAULT_SEARCH_CAP if search_cap is None else int(search_cap)).cast("int").alias("search_cap"),
        _int_list(buckets).alias("buckets"),
        "title_filters", "job_type_filters", "run_extract_jobs")


def search_grid(resolved: DataFrame) -> DataFrame:
    """Keyword x location cross product per candidate, positions from 0, in order."""
    kw = resolved.select("*", F.posexplode("keywords").alias("keyword_pos", "keyword"))
    grid = kw.select("*", F.posexplode("locations").alias("location_pos", "location"))
    return grid.drop("keywords", "locations")


def number_searches(grid: DataFrame, order: list[str], name: str) -> DataFrame:
    return global_index(grid, order, name)


def expand_radii(grid: DataFrame) -> DataFrame:
    """One row per grid row and radius bucket at or below the maximum (else the maximum)."""
    within = F.filter(F.col("buckets"), lambda b: b <= F.col("max_radius"))
    radii = F.when(F.size(within) > 0, within).otherwise(F.array(F.col("max_radius")))
    return grid.select("*", F.posexplode(radii).alias("bucket_pos", "radius"))


def with_search_zip(grid: DataFrame) -> DataFrame:
    return grid.withColumn("zipcode", places.search_zip(F.col("location")))


def search_requests(searches: DataFrame, default_timespan: str | None) -> DataFrame:
    """Request URL of every search and page start 0, 25, ..., 975; fetches nothing."""
    span = rules.DEFAULT_TIMESPAN if default_timespan is None else default_timespan
    starts = F.sequence(F.lit(0), F.lit(rules.MAX_RESULTS - rules.PAGE_SIZE), F.lit(rules.PAGE_SIZE))
    rows = searches.select("search_id", "keyword", "search_location", "timespan", "experience_levels",
                           "distance_miles", F.explode(starts).alias("start"))
    tpr = urls.timespan_code(F.coalesce(F.col("timespan"), F.lit(span)))
    return rows.select(
        "search_id", F.col("start").cast("int").alias("start"),
        urls.search_url(F.col("keyword"), F.col("search_location"), tpr, F.col("start"),
                        F.col("experience_levels"), F.col("distance_miles")).alias("url"))


def sample_pairs(grid: DataFrame, n: int, seed: int) -> DataFrame:
    """Up to ``n`` distinct (keyword, location) pairs in seeded random order, ranked 1..k.

    A seeded hash orders the pairs; the ``n`` smallest are taken with a
    distributed top-k (each task keeps ``n``), so only ``n`` rows meet.
    """
    from pyspark.sql import Window
    pairs = grid.select("keyword", "location").distinct()
    keyed = pairs.withColumn("_h", F.xxhash64(F.lit(seed), F.col("keyword"), F.col("location")))
    top = keyed.orderBy("_h", "keyword", "location").limit(n)
    return top.select("keyword", "location",
                      F.row_number().over(Window.orderBy("_h", "keyword", "location")).cast("int").alias("rank"))
