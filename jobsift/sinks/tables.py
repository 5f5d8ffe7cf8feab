"""Table sinks: new snapshots, appends and the CSV export.

A snapshot is written to a fresh folder and read back, so the table being
read is never overwritten and the result's lineage starts at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift.session import work_path

CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"'}


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table under the session's shared checkpoint root."""
    return work_path(spark, "tables", name)


def write_snapshot(df: DataFrame, name: str, path: str | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot folder and return the snapshot as read back."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if partition_by:  # a table without rows has no files that tell its columns
        return spark.read.schema(df.schema).parquet(target).select(*df.columns)
    return spark.read.parquet(target)


def write_history(history: DataFrame, path: str | None = None, observation: Observation | None = None) -> DataFrame:
    """Write a history snapshot stored by the day of ``date_extracted``; with the counts of ``observation`` beside it.

    Jobs that read the snapshot as their history skip the days they don't need.
    """
    columns = [c for c in history.columns if c != "day"]
    by_day = history.withColumn("day", F.to_date("date_extracted"))
    if observation is None:
        return write_snapshot(by_day, "history", path, ["day"]).select(*columns)
    return write_counted(by_day, "history", observation, path, ["day"]).select(*columns)


def write_bucketed(df: DataFrame, table: str, keys: list[str], clustered: bool = False) -> DataFrame:
    """Write ``df`` as a new catalog table in one bucket of ``keys`` for each shuffle partition.

    Merging updates into it by ``keys`` then shuffles the updates only.
    ``clustered`` says that rows with equal keys already lie together, as after
    such a merge; otherwise they are brought together first.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df if clustered else df.repartition(buckets, *keys)
    (rows.write.mode("errorifexists").option("path", new_table_path(spark, table))
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))
    return spark.table(table)


def write_counted(df: DataFrame, name: str, observation: Observation, path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write a snapshot, and what ``observation`` counted meanwhile to ``<path>_counts`` (name, value)."""
    spark = df.sparkSession
    path = path or new_table_path(spark, name)
    snapshot = write_snapshot(df, name, path, partition_by)
    counts = spark.createDataFrame(list(observation.get.items()), "name string, value bigint")
    write_snapshot(counts, f"{name}_counts", f"{path}_counts")
    return snapshot


def append_batch(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``; appending a batch twice appends twice."""
    df.write.mode("append").parquet(path)
    return df


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to a CSV folder with a header, every field quoted."""
    rows.write.mode("append").options(**CSV_OPTIONS).csv(path)
    return rows
