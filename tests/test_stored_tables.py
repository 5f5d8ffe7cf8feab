"""Tables that are kept between runs: history by day, and tables in buckets of their key."""

import datetime as dt
import re
import uuid
from jobsift.sinks.tables import write_history
from tests.test_plans import plan_text

NOW = dt.datetime(2026, 4, 1, 12)


def rows(df):
    return sorted(map(str, df.collect()))


def above_stored_scan(df):
    """The plan's steps between its result and the scan of the bucketed table."""
    lines = [(re.search(r"\w", line).start(), line) for line in plan_text(df).splitlines() if re.search(r"\w", line)]
    at = next(i for i, (_, line) in enumerate(lines) if "FileScan" in line and "Bucketed: true" in line)
    depth, steps = lines[at][0], []
    for indent, line in reversed(lines[:at]):
        if indent < depth:
            depth = indent
            steps.append(line)
    return "\n".join(steps)


def history(spark, sf001):
    return spark.read.parquet(f"{sf001}/history.parquet")


def test_a_history_without_rows_can_be_read_back(spark, sf001, tmp_path):
    none = write_history(history(spark, sf001).limit(0), f"{tmp_path}/history")
    assert none.count() == 0 and none.columns == history(spark, sf001).columns
