"""YAML profile files to one row per candidate entry with the file's settings.

A profile file holds a ``settings`` block (the run defaults) and a
``candidates`` list.  Files are read whole (``wholetext``), one per row, and
parsed on the executors; a file that does not parse gives no rows and is
reported through a Spark ``Observation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.session import expose_package

ENTRY_FIELDS = [
    ("candidate_id", T.StringType()), ("name", T.StringType()),
    ("keywords", T.ArrayType(T.StringType())), ("locations", T.ArrayType(T.StringType())),
    ("title_filters", T.ArrayType(T.StringType())), ("job_type_filters", T.ArrayType(T.StringType())),
    ("distance_miles", T.IntegerType()), ("run_extract_jobs", T.BooleanType()),
]
SETTINGS_FIELDS = [
    ("default_location", T.StringType()), ("default_keywords", T.ArrayType(T.StringType())),
    ("search_timespan", T.StringType()), ("default_distance_miles", T.IntegerType()),
    ("jobs_per_location_limit", T.IntegerType()), ("total_run_limit", T.IntegerType()),
    ("distance_buckets", T.ArrayType(T.IntegerType())),
]
PROFILE_ROWS = T.StructType([T.StructField(n, t) for n, t in ENTRY_FIELDS + SETTINGS_FIELDS]
                            + [T.StructField("file", T.StringType()), T.StructField("bad_file", T.BooleanType())])
# Settings keys as written in a file, and the output column each fills.
SETTINGS_KEYS = {"default_location": "default_location", "default_keywords": "default_keywords",
                 "search_timespan": "search_timespan", "distance_miles": "default_distance_miles",
                 "jobs_per_location_limit": "jobs_per_location_limit",
                 "total_run_limit": "total_run_limit", "distance_buckets": "distance_buckets"}


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            return None
        return [_coerce(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.IntegerType):
        return int(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if isinstance(dtype, T.BooleanType):
        return value if isinstance(value, bool) else None
    return str(value)


def _parse_files(batches):
    import pandas as pd
    import yaml

    names = [f.name for f in PROFILE_ROWS.fields]
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["value"]):
            try:
                doc = yaml.safe_load(content)
                if not isinstance(doc, dict) or not isinstance(doc.get("candidates", []), list):
                    raise ValueError("not a profile file")
            except Exception:
                rows.append({**{n: None for n in names}, "file": path, "bad_file": True})
                continue
            settings = doc.get("settings") or {}
            fixed = {col: _coerce(settings.get(key), dict(SETTINGS_FIELDS)[col])
                     for key, col in SETTINGS_KEYS.items()}
            for entry in doc.get("candidates") or []:
                if not isinstance(entry, dict):
                    continue
                row = {n: _coerce(entry.get(n), t) for n, t in ENTRY_FIELDS}
                rows.append({**row, **fixed, "file": path, "bad_file": False})
        yield pd.DataFrame(rows, columns=names)


def read_profiles(spark: SparkSession, path: str, observation: Observation | None = None) -> DataFrame:
    """One row per candidate entry of the YAML files under ``path``."""
    expose_package(spark)
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), "value")
    parsed = files.mapInPandas(_parse_files, PROFILE_ROWS)
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col("bad_file")).alias("bad_files"))
    return parsed.filter(~F.col("bad_file")).drop("file", "bad_file")


def bad_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` that do not parse as profile files."""
    expose_package(spark)
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"), "value")
    return files.mapInPandas(_parse_files, PROFILE_ROWS).filter("bad_file").select("file")
