"""Structured run-log lines to an event table.

A line reads ``YYYY-MM-DD HH:MM:SS LEVEL   [job_id=..] [step=..] [event=..]
[exception_type=..] message=<text>``; the run id is in the file path
(``.../run-<run_id>/...``).  Traceback continuation lines do not parse; they
give no row and are counted through a Spark ``Observation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobsift.functions.times import parse_naive

LINE_PATTERN = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (\w+) +"
                r"(?:job_id=(\S+) )?(?:step=(\S+) )?(?:event=(\S+) )?(?:exception_type=(\S+) )?"
                r"message=(.*)$")
RUN_ID_PATTERN = r"run-([^/\\]*)"

EVENT_COLUMNS = ["run_id", "seq", "ts", "level", "job_id", "step", "event", "exception_type", "message"]


def _group(i: int):
    return F.regexp_extract(F.col("line"), "(?s)" + LINE_PATTERN, i)


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``parsed`` flag (no filtering)."""
    ok = F.col("line").rlike("(?s)" + LINE_PATTERN)
    opt = [F.nullif(_group(i), F.lit("")) for i in (3, 4, 5, 6)]
    return log_lines.select(
        F.regexp_extract(F.col("file_path"), RUN_ID_PATTERN, 1).alias("run_id"),
        F.col("line_no").alias("seq"),
        parse_naive(_group(1), "yyyy-MM-dd HH:mm:ss").alias("ts"),
        _group(2).alias("level"),
        opt[0].alias("job_id"), opt[1].alias("step"), opt[2].alias("event"),
        opt[3].alias("exception_type"),
        _group(7).alias("message"),
        (ok & parse_naive(_group(1), "yyyy-MM-dd HH:mm:ss").isNotNull()).alias("parsed"))


def read_run_events(log_lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parsed events, one per line that parses; unparsed lines only counted.

    Pass an ``Observation`` to receive ``unparsed`` and ``lines`` counts
    once the result is computed (no second pass over the data).
    """
    lines = parse_lines(log_lines)
    if observation is not None:
        lines = lines.observe(observation,
                              F.count_if(~F.col("parsed")).alias("unparsed"),
                              F.count(F.lit(1)).alias("lines"))
    return lines.filter(F.col("parsed")).select(*EVENT_COLUMNS)
