"""Named jobs over run logs, application attempts and refresh schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import times
from jobsift.operators import applications as AP, reports as R
from jobsift.sinks import tables as sinks
from jobsift.sources.run_log import read_run_events as parse_events
from jobsift.tables import Tables


def read_run_events(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the parsed run-log events; the number of lines, and of those that don't parse, goes to ``<path>_counts``."""
    lines = Observation("run_events")
    return sinks.write_counted(parse_events(Tables(spark, base_dir).log_lines, lines), "run_events", lines, path)


def _events(spark, base_dir):
    return parse_events(Tables(spark, base_dir).log_lines)


def build_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run-log row per run, written as a new snapshot and read back."""
    rows = R.build_run_log(_events(spark, base_dir))
    return sinks.write_snapshot(rows, "run_log")


def retries_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retry counts per run and step, ranked."""
    return R.retries_by_step(_events(spark, base_dir)).select("run_id", "step", "retries", "first_seq", "rank")


def recent_errors(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Last k errors per run, oldest first."""
    return R.recent_errors(_events(spark, base_dir), k)


def run_funnel(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
               blocklist=None) -> DataFrame:
    """Per run: card funnel from dispositions and counters from the run log."""
    from jobsift.plans.cards import card_dispositions
    return R.run_funnel(card_dispositions(spark, base_dir, as_of, blocklist), _events(spark, base_dir))


def application_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempt outcomes per candidate."""
    return AP.application_totals(Tables(spark, base_dir).applications)


def recent_application_ids(spark: SparkSession, base_dir: str,
                           as_of: dt.datetime = rules.APPLICATIONS_AS_OF) -> DataFrame:
    """Job ids attempted in the 48 hours before as_of."""
    return AP.recent_application_ids(Tables(spark, base_dir).applications, as_of)


def split_page_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job and company parsed from each attempt's page title."""
    return AP.split_page_titles(Tables(spark, base_dir).applications)


def record_applications(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the attempts to the application log table and return what was appended."""
    rows = AP.application_log_rows(Tables(spark, base_dir).applications)
    return sinks.append_batch(rows, log_path or sinks.new_table_path(spark, "application_log"))


def due_schedules(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.SCHEDULE_AS_OF,
                  workflow: int | None = None) -> DataFrame:
    """Schedules due at as_of; an unparseable next run time counts as due."""
    s = Tables(spark, base_dir).schedules
    if workflow is not None:
        s = s.filter(F.col("automation_workflow_id") == F.lit(workflow))
    parsed = times.parse_schedule_time(F.col("next_run_at"))
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return (s.select("id", "automation_workflow_id", parsed.alias("next_run"))
            .filter(F.col("next_run").isNull() | (stamp >= F.col("next_run"))))


def with_next_run(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.NEXT_RUN_AS_OF) -> DataFrame:
    """Next run time of every schedule after a run at as_of."""
    s = Tables(spark, base_dir).schedules
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return s.select("id",
                    times.format_seconds(times.next_run(stamp, F.col("frequency"), F.col("interval_value")))
                    .alias("next_run_at"),
                    times.format_seconds(stamp).alias("last_run_at"))
