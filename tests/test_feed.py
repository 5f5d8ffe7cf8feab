"""Candidate feed, run log and profile files: versions of profiles, and counts of what was turned away."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobsift.operators import candidates as CD
from jobsift.plans import activity, feed, profiles
from jobsift.sources.feed import read_candidate_feed
from jobsift.tables import Tables


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(spark, path):
    return {r.name: r.value for r in spark.read.parquet(f"{path}_counts").collect()}


def flag_of(record):
    value = json.loads(record).get("run_extract_jobs")
    return value is None or bool(value)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_versions_of_profiles(spark, request, folder):
    responses = Tables(spark, request.getfixturevalue(folder)).candidate_feed
    records = read_candidate_feed(responses)
    flags = {(r.response_id, r.position): flag_of(r.j)
             for r in records.select("response_id", "position", F.to_json("record").alias("j")).collect()}
    rows = defaultdict(dict)
    for r in sorted(CD.normalize_candidates(records).collect(), key=lambda r: (r.fetched_at, r.response_id, r.position)):
        if r.candidate_id not in ("", "None", "unknown"):
            rows[r.candidate_id][r.fetched_at] = (r.keywords, r.locations, flags[r.response_id, r.position])
    want = []
    for candidate, by_time in rows.items():
        starts = []
        for at, profile in by_time.items():
            if not starts or starts[-1][1] != profile:
                starts.append((at, profile))
        for n, (at, profile) in enumerate(starts):
            want.append((candidate, n + 1, at, starts[n + 1][0] if n + 1 < len(starts) else None, *profile))
    assert max(w[1] for w in want) > 1
    assert as_rows(CD.profile_versions(records)) == sorted(want, key=repr)

    stored = None
    for day in (8, 16, 16, 40):  # in several batches, one of which comes twice
        until = dt.datetime(2026, 3, 1) + dt.timedelta(days=day)
        batch = records.filter(F.col("fetched_at") < F.lit(until).cast("timestamp_ntz"))
        stored = CD.write_snapshot(CD.profile_versions(batch, stored), "versions")
    assert as_rows(stored) == sorted(want, key=repr)


def test_rejected_responses_are_counted_while_reading(spark, tmp_path):
    at = dt.datetime(2026, 3, 1)
    # Made up for the test: one response of each kind.
    bodies = [(200, "application/json", '[{"id": 1}, {"id": null}]'), (200, "Application/JSON; charset=utf-8", '{"data": [{"id": "x"}]}'),
              (500, "application/json", "[]"), (None, "application/json", "[]"), (200, "text/html", "<html>"), (200, None, "[]"),
              (200, "application/json", '[{"id": 1}'), (200, "application/json", ""), (200, "application/json", '{"error": 1}')]
    spark.createDataFrame([(i, at, *b) for i, b in enumerate(bodies)],
                          "response_id bigint, fetched_at timestamp_ntz, status_code int, content_type string, body string") \
        .write.parquet(str(tmp_path / "candidate_feed.parquet"))
    path = str(tmp_path / "records")
    got = feed.read_candidate_feed(spark, str(tmp_path), path).select("response_id", "position", F.to_json("record")).collect()
    assert sorted(map(tuple, got)) == [(0, 0, '{"id":1}'), (0, 1, '{"id":null}'), (1, 0, '{"id":"x"}')]
    assert counts(spark, path) == {"rejected_status": 2, "rejected_content_type": 2, "rejected_parse": 2, "rejected_shape": 1}


def test_lines_that_do_not_parse_are_counted_while_reading(spark, tmp_path):
    lines = ["2026-03-01 10:00:00 INFO   event=run_start message=a=b", "Traceback (most recent call last):",
             "2026-03-01 10:00:01 ERROR job_id=7 step=open message=", "2026-13-01 10:00:00 INFO message=no such month"]
    spark.createDataFrame([("logs/run-r1/x.log", i, line) for i, line in enumerate(lines, 1)],
                          "file_path string, line_no bigint, line string").write.parquet(str(tmp_path / "log_lines.parquet"))
    path = str(tmp_path / "events")
    got = activity.read_run_events(spark, str(tmp_path), path).select("run_id", "seq", "job_id", "event", "message").collect()
    assert sorted(map(tuple, got)) == [("r1", 1, None, "run_start", "a=b"), ("r1", 3, "7", None, "")]
    assert counts(spark, path) == {"unparsed": 2, "lines": 4}


def test_bad_profile_files_are_counted_while_reading(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    (files / "a.yaml").write_text("settings: {distance_miles: 5}\ncandidates: [{candidate_id: c1, keywords: [Go, Go]}]\n")
    (files / "b.yaml").write_text("candidates: [unclosed\n  - : :\n")
    path = str(tmp_path / "profiles")
    got = profiles.read_profiles(spark, str(files), path).collect()
    assert [(r.candidate_id, r.keywords, r.default_distance_miles) for r in got] == [("c1", ["Go", "Go"], 5)]
    assert counts(spark, path) == {"bad_files": 1}


def test_aliases_of_candidate_records(spark):
    # Made up for the test: each record uses other names for the same things.
    made = [{"candidate_id": 5, "id": 9, "full_name": "", "name": "Ann", "zipcodes": 75001, "skills": " SQL, ,Go "},
            {"id": "x", "candidate": {"full_name": "Bo", "email": "b@x.example", "zip_code": "10001", "keywords": ["a,b"]}},
            {"candidate_id": None, "locations": ["Paris"], "run_extract_jobs": False},
            {"candidate_id": "gone", "locations": []}]
    records = spark.createDataFrame([(1, i, dt.datetime(2026, 3, 1), json.dumps(r)) for i, r in enumerate(made)],
                                    "response_id bigint, position int, fetched_at timestamp_ntz, j string") \
        .withColumn("record", F.parse_json("j"))
    got = {r.position: r for r in CD.normalize_candidates(records).collect()}
    assert sorted(got) == [0, 1, 2]
    assert (got[0].candidate_id, got[0].name, got[0].locations, got[0].keywords) == ("5", "Ann", ["75001"], ["SQL", "Go"])
    assert (got[1].candidate_id, got[1].name, got[1].username, got[1].locations, got[1].keywords) == \
        ("x", "Bo", "b@x.example", ["10001"], ["a,b"])
    assert (got[2].candidate_id, got[2].locations, got[2].run_extract_jobs) == ("None", ["Paris"], False)
