"""Suppression that goes on from what earlier calls left, and a job that floods the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.operators import ttl
from jobsift.tables import CARDS_SCHEMA

T0 = dt.datetime(2026, 3, 1, 9)


def _fold(sights):
    """One sighting after the other: the acceptances with what each suppressed."""
    last, out = {}, []
    for job, at, run, seq in sorted(sights, key=lambda s: s[1:]):
        if job in last and at <= last[job][1] + dt.timedelta(days=3):
            last[job][4] += 1
        else:
            last[job] = [job, at, run, seq, 0]
            out.append(last[job])
    return sorted(map(tuple, out))


def _sightings(jobs):
    """Made up for the test: (job, days after T0) as sightings of hourly runs."""
    return [(job, T0 + dt.timedelta(days=day), f"r{day:06.2f}", i) for i, (job, day) in enumerate(jobs)]


def _cards(spark, sights):
    return spark.createDataFrame([(run, "s", "c", seq, job, [f"/jobs/view/{job}/"], None, None, None, "x", "1", at) for job, at, run, seq in sights], CARDS_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("rows", [0, 200_000])
def test_frequent_jobs_are_dealt_into_parts(spark, rows):
    sights = _sightings([("hot", i / 50) for i in range(900)] + [(f"j{i % 60}", i / 30) for i in range(600)])
    table = spark.createDataFrame(sights, "job_id string, captured_at timestamp_ntz, run_id string, seq bigint")
    assert _rows(ttl.dedupe_with_ttl(table, broadcast_rows=rows)) == _fold(sights)


def test_no_sightings(spark):
    empty = spark.createDataFrame([], "job_id string, captured_at timestamp_ntz, run_id string, seq bigint")
    assert ttl.dedupe_with_ttl(empty).count() == 0


def test_only_days_from_the_last_acceptance_on_are_read(spark):
    sights = _sightings([("a", 0), ("a", 4), ("a", 8), ("b", 1)])
    schema = "job_id string, captured_at timestamp_ntz, run_id string, seq bigint"
    accepted = ttl.dedupe_with_ttl(spark.createDataFrame(sights, schema))
    memory = accepted.groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct(*ttl.ACCEPTED_COLUMNS[1:]))).alias("accepted"))
    new = [("a", T0 + dt.timedelta(days=9), "r9", 50)]
    asked = []

    def since(time):
        asked.append(time)
        return spark.createDataFrame([s for s in sights + new if s[1] >= time], schema)

    changed = ttl.fold_new_sightings(spark.createDataFrame(new, schema), memory, since).collect()
    assert asked == [T0 + dt.timedelta(days=8)]
    assert [(r.job_id, [a.suppressed for a in r.accepted]) for r in changed] == [("a", [0, 0, 1])]
