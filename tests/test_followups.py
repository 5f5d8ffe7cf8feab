"""Closing positions, hosts, hidden matches and the as-of join against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.plans import cards as C, findings
from jobsift.tables import Tables

DAY = dt.datetime(2026, 3, 5)


# Made up for the test: detail pages with and without an apply control.
OPEN = '<section class="job-details"><a class="apply-button" href="https://x.example/1">Apply</a></section>'
DEAD = '<section class="job-details"><p>No longer accepting applications</p></section>'


def test_hosts_add_up_to_the_jobs_outside_the_board(spark, sf001):
    hosts = defaultdict(lambda: (set(), set(), set()))
    for p in C.build_postings(spark, sf001).filter("not is_easy_apply").collect():
        rest = (p.apply_url or "").partition("//")[2]
        host = rest.replace("?", "/").replace("#", "/").split("/")[0].lower()
        for part, value in zip(hosts[host], (p.job_url_type, p.source_job_id, p.company)):
            part.add(value)
    got = findings.apply_hosts(spark, sf001).collect()
    assert hosts and {r.host: ({r.job_url_type}, r.jobs, r.companies) for r in got} == {
        h: (types, len(jobs), len(companies)) for h, (types, jobs, companies) in hosts.items()}


def test_matches_that_went_to_others(spark, sf001):
    t = Tables(spark, sf001)
    keys = ["run_id", "seq"]
    fitting = (C.filter_titles(spark, sf001).intersect(C.filter_blocklist(spark, sf001))
               .join(C.with_job_id(spark, sf001).distinct(), keys).filter("job_id is not null")
               .join(t.cards.select(*keys, "candidate_id", "captured_at").distinct(), keys))
    found, given = {}, defaultdict(set)
    for r in fitting.collect():
        pair = r.candidate_id, r.job_id
        found[pair] = min(found.get(pair, r.captured_at), r.captured_at)
    for r in C.card_dispositions(spark, sf001).filter("disposition = 'accepted'").collect():
        given[r.job_id].add(r.candidate_id)
    for r in t.history.filter(F.col("candidate_id").isNotNull()).collect():
        given[r.job_id].add(r.candidate_id)
    want = {(c, j): (at, sorted(given[j])) for (c, j), at in found.items() if c not in given[j]}
    got = findings.hidden_matches(spark, sf001, rules.DEFAULT_AS_OF).collect()
    assert want and {(r.candidate_id, r.job_id): (r.found_at, r.credited_to) for r in got} == want and len(got) == len(want)
