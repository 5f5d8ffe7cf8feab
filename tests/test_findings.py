"""Follow-up jobs against plain Python that goes through the same cards one by one."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.operators.capped_run import cap_dispositions as dispose_capped
from jobsift.operators.dispositions import seen_ids
from jobsift.plans import cards as C, findings
from jobsift.sources import html as H
from jobsift.tables import Tables


@pytest.fixture(scope="module")
def sightings(spark, sf001):
    """Every distinct card with its job id and parsed fields."""
    t = Tables(spark, sf001)
    ids = C.with_job_id(spark, sf001).distinct()
    fields = C.parse_card_fields(spark, sf001)
    meta = t.cards.select("run_id", "seq", "search_id", "candidate_id", "captured_at", "text").distinct()
    return sorted((r.asDict() for r in meta.join(ids, ["run_id", "seq"]).join(fields, ["run_id", "seq"]).collect()),
                  key=lambda r: (r["captured_at"], r["run_id"], r["seq"]))


def test_reposts_point_to_the_first_job_of_an_opening(spark, sf001, sightings):
    first, last = {}, {}
    for c in sightings:
        if c["job_id"]:
            first.setdefault(c["job_id"], c["captured_at"])
            last[c["job_id"]] = c
    openings = defaultdict(list)
    for job, c in last.items():
        if not {c["title"], c["company"]} & {"", "unknown"}:
            openings[c["title"], c["company"], c["location"]].append((first[job], job))
    want = {(job, min(jobs)[1]) for jobs in openings.values() for _, job in jobs if job != min(jobs)[1]}
    got = findings.reposted_jobs(spark, sf001).collect()
    assert want and {(r.job_id, r.original_job_id) for r in got} == want and len(got) == len(want)


def test_queue_holds_fresh_easy_apply_jobs(spark, sf001, sightings):
    as_of = dt.datetime(2026, 3, 25)
    recent = {r.job_id for r in Tables(spark, sf001).applications.collect() if r.timestamp > as_of - dt.timedelta(hours=48)}
    last = {(c["candidate_id"], c["job_id"]): c for c in sightings if c["job_id"] and c["captured_at"] <= as_of}
    want = {(*key, c["run_id"], c["seq"], c["title"]) for key, c in last.items()
            if c["text"] and "Easy Apply" in c["text"] and "Applied" not in c["text"] and key[1] not in recent}
    got = findings.application_queue(spark, sf001, as_of).collect()
    assert want and {(r.candidate_id, r.job_id, r.run_id, r.seq, r.title) for r in got} == want and len(got) == len(want)


def test_overlap_of_searches(spark, sf001, sightings):
    found = defaultdict(set)
    for c in sightings:
        if c["job_id"]:
            found[c["run_id"], c["job_id"]].add(c["search_id"])
    want = defaultdict(lambda: [0, 0, 0])
    per_search = defaultdict(lambda: [0, 0])
    for searches in found.values():
        for s in searches:
            per_search[s][0] += 1
            per_search[s][1] += len(searches) == 1
    for s in Tables(spark, sf001).searches.collect():
        if s.search_id in per_search:
            row = want[s.candidate_id, s.keyword, s.search_location, s.distance_miles]
            row[0] += 1
            row[1] += per_search[s.search_id][0]
            row[2] += per_search[s.search_id][1]
    got = findings.search_overlap(spark, sf001).collect()
    assert {tuple(r[:4]): list(r[4:]) for r in got} == dict(want)


def test_outcomes_count_attempts_after_acceptance(spark, sf001):
    rows = findings.job_outcomes(spark, sf001).collect()
    postings = C._postings(spark, sf001, rules.DEFAULT_AS_OF, None).select("source_job_id", "captured_at", "run_id", "seq", "company").collect()
    first = {}
    for p in sorted(postings, key=lambda p: (p.captured_at, p.run_id, p.seq)):
        first.setdefault(p.source_job_id, p)
    tries = defaultdict(set)
    for a in Tables(spark, sf001).applications.collect():
        if a.attempted and a.job_id in first and a.timestamp >= first[a.job_id].captured_at:
            tries[a.job_id].add(tuple(a))
    assert len(rows) == len(first)
    for r in rows:
        made = tries[r.job_id]
        assert (r.accepted_at, r.company, r.attempts) == (first[r.job_id].captured_at, first[r.job_id].company, len(made))
        assert r.first_attempt_at == min((a[0] for a in made), default=None)
        assert r.submitted == any(a[4] for a in made)


def _run_with_caps(rows, groups, n, m):
    """Card by card: ``rows`` are (run, seq, search, job, verdict without caps and duplicates)."""
    out, shown, taken = {}, set(), set()
    in_search, in_group, closed = defaultdict(int), defaultdict(int), {}
    for run, seq, search, job, verdict in sorted(rows):
        group = run, groups.get(search, search)
        closed.setdefault((run, search), in_group[group] >= m)
        if job is None:
            out[run, seq] = "no_id"
        elif (run, search, job) in shown or (run, job) in taken or verdict == "seen":
            out[run, seq] = "duplicate"
        elif verdict != "fine":
            out[run, seq] = verdict
        elif closed[run, search] or in_search[run, search] >= n:
            out[run, seq] = "capped"
        else:
            out[run, seq] = "accepted"
            taken.add((run, job))
            in_search[run, search] += 1
            in_group[group] += 1
        shown.add((run, search, job))
    return out


@pytest.mark.parametrize(("n", "m"), [(20, 10), (3, 4), (1, 1)])
def test_caps_bind_card_by_card(spark, sf001, sightings, n, m):
    t = Tables(spark, sf001)
    seen = {r.job_id for r in seen_ids(t.history, rules.DEFAULT_AS_OF).collect()}
    titled = {(r.run_id, r.seq) for r in C.filter_titles(spark, sf001).collect()}
    free = {(r.run_id, r.seq) for r in C.filter_blocklist(spark, sf001).collect()}
    rows = []
    for c in sightings:
        key = c["run_id"], c["seq"]
        verdict = ("seen" if c["job_id"] in seen else "title_miss" if key not in titled
                   else "blocked" if key not in free else "fine")
        rows.append((*key, c["search_id"], c["job_id"], verdict))
    groups = {s.search_id: (s.candidate_id, s.keyword, s.search_location) for s in t.searches.collect()}
    got = C.cap_dispositions(spark, sf001, per_search=n, per_location=m).collect()
    assert {(r.run_id, r.seq): r.disposition for r in got} == _run_with_caps(rows, groups, n, m)
    assert len(got) == len(rows)


def test_searches_that_take_turns(spark, sf001):
    t = Tables(spark, sf001)
    # Made up for the test: three searches of one run whose cards alternate and share jobs.
    made = [(i, f"s{i % 3}", str(100 + i * i % 7)) for i in range(60)]
    cards = spark.createDataFrame(made, "seq bigint, search_id string, data_job_id string").select(
        "*", F.lit("r").alias("run_id"), F.lit("nobody").alias("candidate_id"), F.array().cast("array<string>").alias("hrefs"),
        *[F.lit("x").alias(c) for c in ("text", "company_text", "location_text", "search_location", "zipcode")],
        F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz").alias("captured_at"))
    got = dispose_capped(cards, t.profiles, seen_ids(t.history, rules.DEFAULT_AS_OF), t.searches, 1, 5).cards.collect()
    assert {(r.run_id, r.seq): r.disposition for r in got} == _run_with_caps(
        [("r", seq, search, job, "fine") for seq, search, job in made], {}, 1, 5)


def test_caps_that_never_bind_change_nothing(spark, sf001):
    loose = C.cap_dispositions(spark, sf001, per_search=10**6, per_location=10**6)
    plain = C.card_dispositions(spark, sf001)
    assert sorted(map(tuple, loose.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_selector_health_counts_every_card_and_page(spark, sf001):
    t = Tables(spark, sf001)
    tried = defaultdict(int)
    for r in findings.selector_health(spark, sf001).collect():
        tried[r.element] += r.tried
        assert 0 <= r.found <= r.tried
    pages = {(p.search_id, p.page_offset): p.html for p in t.result_pages.collect()}
    n_cards = sum(len(list(H.cards_of_page(html))) for html in pages.values())
    assert tried == {"job_id": n_cards, "company": n_cards, "location": n_cards, "apply": t.detail_pages.count()}


def test_cards_and_badges_are_told_by_whole_class_names():
    # Made up for the test.
    page = ('<div class="job-card wide"><a href="/view/1">Cook<span class="badge">Promoted</span>here</a>'
            '<div class="job-card__company">Inn</div></div>')
    assert [c[3:5] for c in H.cards_of_page(page)] == [("Cook\nPromoted\nhere\nInn", "Inn")]


def test_rejected_input_adds_up(spark, sf001, tmp_path):
    good, bad = tmp_path / "a.yaml", tmp_path / "b.yaml"
    good.write_text("candidates: []\n")
    bad.write_text("candidates: [unclosed\n  - : :\n")
    rows = {(r.source, r.reason): r.n for r in findings.rejected_input(spark, sf001, str(tmp_path)).collect()}
    t = Tables(spark, sf001)
    assert rows["profiles", "unparsed"] == 1
    assert rows["cards", "no_id"] == C.card_dispositions(spark, sf001).filter("disposition = 'no_id'").count()
    lines = t.log_lines.count()
    from jobsift.sources.run_log import read_run_events
    assert rows["log_lines", "unparsed"] == lines - read_run_events(t.log_lines).count()
    assert rows["history", "expired"] == t.history.filter("date_extracted < timestamp_ntz'2026-03-17 00:00:00'").count()
