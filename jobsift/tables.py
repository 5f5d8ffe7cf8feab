"""Reading the input tables of a folder, and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift import rules

# Declared schemas of the inputs that are also read as streams (a stream
# source needs its schema up front; it is never inferred).
CARDS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("data_job_id", T.StringType()),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("company_text", T.StringType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("search_location", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).cards``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def settings_row(self) -> dict:
        """The profile-file defaults: the one row of ``settings``.

        ``settings`` holds exactly one row that does not grow with the data,
        so its values are read once and become literals of the plan.
        """
        rows = self.settings.limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"settings must hold exactly one row, found {len(rows)}")
        return rows[0].asDict()


def on_days(rows: DataFrame, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """``rows`` without the days before ``since`` and after ``until``, if the table is stored by ``day``.

    Those days' files are not read.  Callers still compare times; a table
    without a column ``day`` is returned as it is.
    """
    if "day" not in rows.columns:
        return rows
    kept = F.lit(True)
    if since is not None:
        kept &= F.col("day").isNull() | (F.col("day") >= F.lit(since.date()))
    if until is not None:
        kept &= F.col("day").isNull() | (F.col("day") <= F.lit(until.date()))
    return rows.filter(kept)


def broadcast_if_small(df: DataFrame, max_rows: int = rules.BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the
    plain DataFrame is returned and the join shuffles (AQE may still demote
    it to a broadcast once it sees the real size).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

