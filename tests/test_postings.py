"""Accepted cards to postings and records, and what is parsed for them, on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsift.operators import postings as P, reports as R
from jobsift.operators.dispositions import CARRIED, decide
from jobsift.plans import batch, cards as C, findings
from jobsift.tables import Tables

T0 = dt.datetime(2026, 3, 10, 8)
BOARD = "https://www.jobboard.example"
LISTING = f"{BOARD}/jobs/view/"
PAGES = "job_id string, url string, html string, resolved_url string, captured_at timestamp_ntz"


def page(job, control, resolved=None, hours=0):
    similar = "<a class='apply-button' href='/similar'>Apply</a>" if "button" in control else ""
    html = f"<html><body>{similar}<section class='job-details'>{control}</section></body></html>"
    return job, f"{LISTING}{job}/", html, resolved, T0 + dt.timedelta(hours=hours)


@pytest.fixture(scope="module")
def accepted(spark):
    texts = {"1": "Data Engineer\nAcme\nAustin, TX", "2": "Analyst\nBolt\nParis\nEasy Apply", "3": "Nurse\nCare", "4": "Cook\nDiner", "5": "Driver\nFleet"}
    rows = [("r1", i, "c1", text, None, None, "Austin, TX", "78701", T0, "s1", job) for i, (job, text) in enumerate(texts.items(), 1)]
    return spark.createDataFrame(rows, "run_id string, seq bigint, candidate_id string, text string, company_text string, location_text string, "
                                       "search_location string, zipcode string, captured_at timestamp_ntz, search_id string, job_id string").select(*CARRIED, "search_id", "job_id")


@pytest.fixture(scope="module")
def pages(spark):
    redirect = f"{BOARD}/redir/redirect?url=https%3A%2F%2Fjobs.acme.example%2F1"
    rows = [page("1", "<a class='apply-button' href='https://old.example/'>Apply</a>"), page("1", f"<a class='apply-button' href='{redirect}'>Apply</a>", hours=5),
            page("2", "<a class='apply-button' href='https://never.example/'>Apply</a>"), page("3", "<button class='apply-button'>Apply</button>", "https://care.example/job"),
            page("4", "<p>closed</p>"), page("99", "<a class='apply-button' href='https://other.example/'>Apply</a>")]
    return spark.createDataFrame(rows + rows[:1], PAGES)


@pytest.fixture(scope="module")
def postings(accepted, pages):
    return P.build_postings(accepted, pages)


def test_postings_take_the_link_of_the_latest_page(postings):
    found = {r.source_job_id: r for r in postings.collect()}
    assert {j: r.apply_url for j, r in found.items()} == {
        "1": "https://jobs.acme.example/1", "2": f"{LISTING}2", "3": "https://care.example/job", "4": f"{LISTING}4", "5": f"{LISTING}5"}
    assert (found["1"].title, found["1"].company, found["1"].location, found["1"].url) == ("data engineer", "acme", "austin, tx", f"{LISTING}1")
    assert [j for j, r in found.items() if r.is_easy_apply] == ["2"] and found["2"].job_url_type == "Easy Apply"


def test_only_needed_pages_are_parsed(spark, accepted, pages):
    jobs = accepted.filter(~F.col("text").contains("Easy Apply")).select("job_id")
    assert sorted((r.job_id, r.captured_at) for r in P.latest_pages(pages, jobs).collect()) == [("1", T0 + dt.timedelta(hours=5)), ("3", T0), ("4", T0)]
    assert P.latest_pages(pages, jobs.limit(0)).count() == 0


def test_records_of_postings(postings):
    record = {r.source_uid: r for r in P.to_positions(postings).collect()}["1"]
    assert (record.company_name, record.city, record.state, record.zip, record.job_url, record.status) == ("acme", "austin", "tx", "78701", "https://jobs.acme.example/1", "open")
    rows = {r.source_uid: r for r in P.to_position_rows(postings, T0).collect()}
    assert rows["4"].job_url == f"{LISTING}4" and rows["4"].zip == "78701" and rows["4"].created_at == rows["4"].updated_at == T0
    exported = {r.source_job_id: r for r in batch.csv_rows(postings, T0).collect()}
    assert len(exported["1"]) == 10 and [exported[j].is_non_easy_apply for j in ("1", "2")] == [True, False]


def test_summary_and_quarantine(accepted, pages, postings):
    row = R.run_summary(postings).first().asDict()
    assert [v for v in row.values() if isinstance(v, int)] == [5, 1, 4]
    found = {r.job_id: (r.reason, r.html is not None) for r in batch.quarantine(accepted, pages).collect()}
    assert found == {"4": ("no_control", True), "5": ("no_detail_page", False)}


def test_a_promoted_job_is_decided_in_parts(spark):
    """One job seen by 600 searches of one run; the first 50 candidates turn it down."""
    rows = [("r", f"s{i}", "hot", i, i >= 50, i % 7 == 0) for i in range(600)]
    firsts = spark.createDataFrame(rows, "run_id string, search_id string, job_id string, seq bigint, title_ok boolean, blocked boolean")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        decided = decide(firsts, spark.createDataFrame([("other",)], "job_id string"))
        got = {r.seq: r.first_disposition for r in decided.collect()}
        plan = decided._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: "duplicate" if i > 50 else "accepted" if i == 50 else "title_miss" for i in range(600)}
    # The only steps that gather a whole job work on one row for each of its parts.
    window = plan[plan.index("Window"):]
    assert window.index("HashAggregate") < window.index("Scan") and "part#" in window[window.index("HashAggregate"):].split("\n")[0]


def test_a_run_with_binding_caps_writes_true_dispositions(spark, sf001, tmp_path):
    source, folder = Tables(spark, sf001.replace("sf0.01", "sf0.001")), str(tmp_path)
    for name in ("cards", "profiles", "history", "searches", "detail_pages", "result_pages"):
        getattr(source, name).write.parquet(f"{folder}/{name}.parquet")
    source.settings.withColumns({"total_run_limit": F.lit(2), "jobs_per_location_limit": F.lit(3)}).write.parquet(f"{folder}/settings.parquet")
    postings = batch.run_extraction(spark, folder, dispositions_path=f"{folder}/dispositions")
    written = {tuple(r) for r in spark.read.parquet(f"{folder}/dispositions").collect()}
    assert written == {tuple(r) for r in C.cap_dispositions(spark, folder, per_search=2, per_location=3).collect()}
    kinds = [r[-1] for r in written]
    assert "capped" in kinds and kinds.count("accepted") == postings.count() < C.card_dispositions(spark, folder).filter("disposition = 'accepted'").count()
    health = {tuple(r) for r in findings.selector_health(spark, folder).collect()}
    for name in ("detail_pages", "result_pages"):
        getattr(source, name).union(getattr(source, name)).write.parquet(f"{folder}/twice/{name}.parquet")
    assert {tuple(r) for r in findings.selector_health(spark, f"{folder}/twice").collect()} == health
