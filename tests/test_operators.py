"""Operators on small tables built here, checked against hand-worked answers."""

import datetime as dt

from pyspark.sql import functions as F

from jobsift.operators import  reports as R, ttl
from jobsift.operators.dispositions import card_dispositions, seen_ids
from jobsift.operators.ordering import global_index
from jobsift.tables import CARDS_SCHEMA

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)


def card(run, search, cand, seq, job, text, minutes=0):
    return (run, search, cand, seq, job, [f"/jobs/view/{job}/"] if job else ["/jobs/about"], text,
            None, None, "Austin, TX", "78701", T0 + dt.timedelta(minutes=minutes))


def profiles(spark, rows):
    return spark.createDataFrame(rows, "candidate_id string, title_filters array<string>")


def test_dispositions_follow_the_order_of_checks(spark):
    cards = spark.createDataFrame([
        card("r1", "s1", "c1", 1, "10", "Data Engineer"),          # accepted
        card("r1", "s1", "c1", 2, "10", "Data Engineer"),          # repeat in the search
        card("r1", "s1", "c1", 3, "11", "Retail Manager"),         # title miss
        card("r1", "s1", "c1", 4, "12", "Data Intern"),            # blocked
        card("r1", "s1", "c1", 5, None, "Data Engineer"),          # no id
        card("r1", "s2", "c2", 6, "11", "Retail Manager"),         # accepted: c2 has no filters
        card("r1", "s2", "c2", 7, "10", "Data Engineer"),          # accepted earlier in the run
        card("r1", "s2", "c2", 8, "13", "Data Engineer"),          # in history
        card("r1", "s2", "c2", 8, "13", "Data Engineer"),          # exact copy: counted once
        card("r2", "s3", "c1", 1, "10", "Data Engineer"),          # runs are independent
        card("r2", "s3", "c1", 2, "14", None),                     # null text misses the filter
    ], CARDS_SCHEMA)
    prof = profiles(spark, [("c1", ["data"]), ("c2", [])])
    hist = spark.createDataFrame([("13", dt.datetime(2026, 3, 31))], "job_id string, date_extracted timestamp_ntz")
    d = card_dispositions(cards, prof, seen_ids(hist, dt.datetime(2026, 4, 1)))
    got = {(r["run_id"], r["seq"]): r["disposition"] for r in d.cards.collect()}
    assert got == {
        ("r1", 1): "accepted", ("r1", 2): "duplicate", ("r1", 3): "title_miss", ("r1", 4): "blocked",
        ("r1", 5): "no_id", ("r1", 6): "accepted", ("r1", 7): "duplicate", ("r1", 8): "duplicate",
        ("r2", 1): "accepted", ("r2", 2): "title_miss"}
    assert d.cards.count() == 10
    assert sorted((r["run_id"], r["job_id"]) for r in d.accepted.collect()) == [
        ("r1", "10"), ("r1", "11"), ("r2", "10")]


def test_a_later_candidate_can_take_a_job_an_earlier_one_rejected(spark):
    cards = spark.createDataFrame([
        card("r1", "s1", "c1", 1, "20", "Retail Manager"),
        card("r1", "s2", "c2", 2, "20", "Retail Manager"),
        card("r1", "s3", "c3", 3, "20", "Retail Manager"),
    ], CARDS_SCHEMA)
    prof = profiles(spark, [("c1", ["data"]), ("c2", ["retail"]), ("c3", [])])
    hist = spark.createDataFrame([], "job_id string, date_extracted timestamp_ntz")
    d = card_dispositions(cards, prof, seen_ids(hist, dt.datetime(2026, 4, 1)))
    got = {r["seq"]: r["disposition"] for r in d.cards.collect()}
    assert got == {1: "title_miss", 2: "accepted", 3: "duplicate"}


def test_seen_window_is_inclusive(spark):
    hist = spark.createDataFrame([("a", dt.datetime(2026, 3, 29)), ("b", dt.datetime(2026, 3, 28, 23, 59)),
                                  ("c", dt.datetime(2026, 4, 1)), ("d", dt.datetime(2026, 4, 1, 0, 0, 1))],
                                 "job_id string, date_extracted timestamp_ntz")
    got = sorted(r[0] for r in seen_ids(hist, dt.datetime(2026, 4, 1)).collect())
    assert got == ["a", "c"]


def test_ttl_recurrence(spark):
    days = [0, 2, 3, 4, 7, 8]
    rows = [("j1", T0 + dt.timedelta(days=d), "r", i) for i, d in enumerate(days)]
    rows += [("j2", T0, "r", 100), ("j2", T0 + dt.timedelta(days=3), "r", 101),
             ("j2", T0 + dt.timedelta(days=3, microseconds=1), "r", 102)]
    s = spark.createDataFrame(rows, "job_id string, captured_at timestamp_ntz, run_id string, seq long")
    out = ttl.dedupe_with_ttl(s)
    got = sorted((r["job_id"], r["accepted_at"], r["suppressed"]) for r in out.collect())
    assert got == [
        ("j1", T0, 2), ("j1", T0 + dt.timedelta(days=4), 1), ("j1", T0 + dt.timedelta(days=8), 0),
        ("j2", T0, 1), ("j2", T0 + dt.timedelta(days=3, microseconds=1), 0)]


def test_ttl_matches_a_sequential_fold(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for j in range(30):
        for i in range(rnd.randint(1, 25)):
            rows.append((f"j{j}", T0 + dt.timedelta(hours=rnd.randint(0, 24 * 20)), f"r{rnd.randint(0, 3)}", i))
    s = spark.createDataFrame(rows, "job_id string, captured_at timestamp_ntz, run_id string, seq long")
    got = sorted((r["job_id"], r["accepted_at"], r["run_id"], r["seq"], r["suppressed"])
                 for r in ttl.dedupe_with_ttl(s).collect())
    want = []
    by_job = {}
    for r in rows:
        by_job.setdefault(r[0], []).append(r)
    for job, rs in by_job.items():
        rs.sort(key=lambda r: (r[1], r[2], r[3]))
        last, cur = None, None
        for r in rs:
            if last is None or r[1] - last > dt.timedelta(days=3):
                if cur:
                    want.append(tuple(cur))
                cur = [job, r[1], r[2], r[3], 0]
                last = r[1]
            else:
                cur[4] += 1
        want.append(tuple(cur))
    assert got == sorted(want)


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = global_index(df, ["k"], "i", partitions=5).collect()
    assert sorted(r["i"] for r in out) == list(range(1000))
    assert all(r["i"] == r["k"] for r in out)


def test_run_log_marks_interrupted_runs(spark):
    ev = spark.createDataFrame([
        ("a", 1, T0, "INFO", None, None, "run_start", None, "go"),
        ("a", 2, T0 + dt.timedelta(minutes=5), "ERROR", None, "s", "job_failed", "E", "x" * 300),
        ("a", 3, T0 + dt.timedelta(minutes=9), "INFO", None, None, "run_end", None, "Run finished status=failed"),
        ("b", 1, T0, "INFO", None, None, "job_saved", None, "saved"),
    ], "run_id string, seq long, ts timestamp_ntz, level string, job_id string, step string, event string, "
       "exception_type string, message string")
    rows = {r["run_id"]: r for r in R.build_run_log(ev).collect()}
    assert rows["a"]["status"] == "failed" and len(rows["a"]["error_summary"]) == 250
    assert rows["b"]["status"] == "interrupted" and rows["b"]["finished_at"] is None
    assert rows["b"]["records_processed"] == 1
