"""Captured HTML parsed back, streams against batch across a restart, sinks read back."""

import datetime as dt
import glob
import json
import os
import tempfile
from jobsift.sources import html as H
from jobsift.sources import pages as S
from jobsift.sources.run_log import read_run_events

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)

PAGE = (
    '<html><head><script>var x = "<div class=job-card>";</script><style>.a{}</style></head><body>'
    '<div class="job-card" data-job-id="42"><a class="job-card__link" href="/jobs/view/42/?a=1&amp;b=2">'
    '<strong>Data &amp; ML Engineer</strong></a><span class="badge">Promoted</span>'
    '<div class="job-card__company">Acme<br>Group</div>'
    '<ul><li class="job-card__location">Austin, TX</li><span class="visually-hidden">hidden</span>'
    '<li><time>2 days ago</time></li></ul>'
    '<div class="result-tile"><a href="/jobs/view/7/">Nested</a></div></div>'
    '<fieldset class="facet" data-section="Title"><legend>Title</legend>'
    '<label class="facet__option"><input type="checkbox">  AI at Scale.ai <br><span>9 results</span></label>'
    '</fieldset><fieldset class="facet" data-section="Company"><label class="facet__option">X</label></fieldset>'
    '</body></html>')

DETAIL = ('<html><body><div class="similar"><a class="apply-button" href="https://other.example/">Apply</a></div>'
          '<section class="job-details"><a class="apply-button" href="/redir/redirect?url=https%3A%2F%2Fa.example">'
          'Easy Apply</a></section></body></html>')


def test_cards_of_a_page():
    cards = list(H.cards_of_page(PAGE))
    positions = [c[0] for c in cards]
    assert positions == list(range(len(cards)))
    outer = cards[0]
    assert outer[1] == "42"
    assert outer[2] == ["/jobs/view/42/?a=1&b=2", "/jobs/view/7/"]
    assert outer[3].split("\n") == ["Data & ML Engineer", "Promoted", "Acme", "Group", "Austin, TX",
                                    "2 days ago", "Nested"]
    assert outer[4] == "Acme" and outer[5] == "Austin, TX"
    nested = [c for c in cards if c[2] == ["/jobs/view/7/"]]
    assert nested and nested[0][1] is None and nested[0][4] is None


def test_apply_control_prefers_the_details_section():
    status, href, text = H.apply_control(DETAIL, "https://www.jobboard.example/jobs/view/1/")
    assert status == "found"
    assert href == "https://www.jobboard.example/redir/redirect?url=https%3A%2F%2Fa.example"
    assert "Easy Apply" in text
    assert H.apply_control("<section class='job-details'><button class='apply-button'>Go</button></section>",
                           "https://x/")[0] == "no_href"
    assert H.apply_control("<p>closed</p>", "https://x/")[0] == "no_control"


def test_facet_labels():
    assert list(H.facet_options(PAGE)) == [("Title", 0, "AI at Scale.ai")]


def test_extraction_in_spark_drops_page_copies(spark):
    pages = spark.createDataFrame([("s1", 0, PAGE, T0)] * 2 + [("s1", 25, "<p>No matching jobs found</p>", T0)],
                                  "search_id string, page_offset int, html string, captured_at timestamp_ntz")
    cards = S.extract_cards(pages)
    assert cards.count() == len(list(H.cards_of_page(PAGE)))
    assert S.extract_facet_labels(pages).count() == 1


def _log_lines(n_runs=3, per_run=40):
    rows = []
    for r in range(n_runs):
        path = f"logs/2026-03-1{r}/run-run{r}/extractor.log"
        for i in range(1, per_run + 1):
            ts = (T0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S")
            event = ["page_loaded", "job_saved", "retry", "job_failed"][i % 4]
            level = "ERROR" if event == "job_failed" else "WARNING" if event == "retry" else "INFO"
            rows.append((path, i, f"{ts} {level:<7} job_id={i} step=s{i % 3} event={event} message=m=x {i} ✅"))
            if event == "job_failed":
                rows.append((path, 1000 + i, "Traceback (most recent call last):"))
    return rows
