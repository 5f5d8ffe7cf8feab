"""Named jobs over captured cards: identity, fields, filters, dispositions, postings.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; the keyword parameters are the job's knobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import places, urls
from jobsift.operators import cards as C
from jobsift.operators import caps, postings as P
from jobsift.operators.capped_run import cap_dispositions as dispose_capped
from jobsift.operators.dispositions import card_dispositions as dispose, seen_ids
from jobsift.tables import Tables


def _dispositions(spark, base_dir, as_of, blocklist):
    t = Tables(spark, base_dir)
    return dispose(t.cards, t.profiles, seen_ids(t.history, as_of), blocklist)


def with_job_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every card row (repeats kept) with the job id it names, or null."""
    cards = Tables(spark, base_dir).cards.select("run_id", "seq", "data_job_id", "hrefs")
    return C.with_job_id(cards).select("run_id", "seq", "job_id")


def with_clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card, its text lines without blanks and badge lines."""
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select("run_id", "seq", "text"))
    return C.with_clean_lines(cards).select("run_id", "seq", "lines")


def parse_card_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card, lower-cased title, company and location."""
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select(
        "run_id", "seq", "text", "company_text", "location_text", "search_location"))
    return C.parse_card_fields(cards).select("run_id", "seq", "title", "company", "location")


def flag_easy_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every card with its Easy Apply flag."""
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select("run_id", "seq", "text"))
    return C.flag_easy_apply(cards).select("run_id", "seq", "is_easy_apply")


def filter_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose text matches one of their candidate's title filters."""
    t = Tables(spark, base_dir)
    cards = C.distinct_cards(t.cards.select("run_id", "seq", "candidate_id", "text"))
    return C.filter_titles(cards, t.profiles).select("run_id", "seq")


def filter_blocklist(spark: SparkSession, base_dir: str, blocklist=None) -> DataFrame:
    """Cards free of blocklisted words."""
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select("run_id", "seq", "text"))
    return C.filter_blocklist(cards, blocklist).select("run_id", "seq")


def filter_unapplied(spark: SparkSession, base_dir: str, blocklist=None) -> DataFrame:
    """Cards not yet applied to and not exactly a blocklisted entry."""
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select("run_id", "seq", "text"))
    return C.filter_unapplied(cards, blocklist).select("run_id", "seq")


def first_seen_in_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest sighting of each job in each search, with the search's sighting count."""
    cards = C.with_job_id(Tables(spark, base_dir).cards.select(
        "run_id", "seq", "search_id", "candidate_id", "captured_at", "data_job_id", "hrefs"))
    keyed = cards.filter(F.col("job_id").isNotNull()).drop("data_job_id", "hrefs")
    firsts = C.first_seen(keyed, ["search_id", "job_id"])
    counts = keyed.groupBy("search_id", "job_id").agg(F.count_distinct("seq").alias("sightings"))
    return firsts.join(counts, ["search_id", "job_id"]).select(
        "search_id", "job_id", "run_id", "seq", "candidate_id", "captured_at", "sightings")


def first_seen_in_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest sighting of each job in each run, with how many searches saw it."""
    cards = C.with_job_id(Tables(spark, base_dir).cards.select(
        "run_id", "seq", "search_id", "candidate_id", "captured_at", "data_job_id", "hrefs"))
    keyed = cards.filter(F.col("job_id").isNotNull()).drop("data_job_id", "hrefs")
    firsts = C.first_seen(keyed, ["run_id", "job_id"])
    counts = keyed.groupBy("run_id", "job_id").agg(F.count_distinct("search_id").alias("searches"))
    return firsts.join(counts, ["run_id", "job_id"]).select(
        "run_id", "job_id", "seq", "search_id", "candidate_id", "captured_at", "searches")


def read_seen_ids(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Distinct job ids in unexpired history, across all candidates."""
    return seen_ids(Tables(spark, base_dir).history, as_of)


def drop_seen(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF) -> DataFrame:
    """Cards with an id that is not in the seen set (anti-join on job id)."""
    t = Tables(spark, base_dir)
    cards = C.with_job_id(C.distinct_cards(t.cards.select("run_id", "seq", "data_job_id", "hrefs")))
    keyed = cards.filter(F.col("job_id").isNotNull()).select("run_id", "seq", "job_id")
    return keyed.join(seen_ids(t.history, as_of), "job_id", "left_anti").select("run_id", "seq", "job_id")


def card_dispositions(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                      blocklist=None) -> DataFrame:
    """One disposition per distinct card: no_id, duplicate, title_miss, blocked or accepted."""
    return _dispositions(spark, base_dir, as_of, blocklist).cards


def cap_dispositions(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF, blocklist=None,
                     per_search: int = rules.TRIAL_SEARCH_CAP, per_location: int = rules.TRIAL_LOCATION_CAP) -> DataFrame:
    """One disposition per distinct card of runs in which both caps are in force."""
    t = Tables(spark, base_dir)
    return dispose_capped(t.cards, t.profiles, seen_ids(t.history, as_of), t.searches, per_search, per_location,
                          blocklist).cards


def _postings(spark, base_dir, as_of, blocklist):
    d = _dispositions(spark, base_dir, as_of, blocklist)
    return P.build_postings(d.accepted, Tables(spark, base_dir).detail_pages)


def build_postings(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                   blocklist=None) -> DataFrame:
    """Accepted cards as postings with apply URL and its class."""
    return _postings(spark, base_dir, as_of, blocklist).select(*P.POSTING_COLUMNS)


def new_postings_by_url_type(spark: SparkSession, base_dir: str,
                             as_of: dt.datetime = rules.DEFAULT_AS_OF, blocklist=None) -> DataFrame:
    """How many new postings a batch accepts, per apply-URL type."""
    return (_postings(spark, base_dir, as_of, blocklist)
            .groupBy("job_url_type").agg(F.count(F.lit(1)).alias("n")))


def to_positions(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                 blocklist=None) -> DataFrame:
    """Published position record per posting."""
    return P.to_positions(_postings(spark, base_dir, as_of, blocklist))


def to_position_rows(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                     blocklist=None) -> DataFrame:
    """Database position row per posting."""
    return P.to_position_rows(_postings(spark, base_dir, as_of, blocklist), as_of)


def with_city_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and state of each stored history location."""
    h = Tables(spark, base_dir).history.select("id", "location")
    city, state = places.city_state(F.col("location"))
    return h.select("id", city.alias("city"), state.alias("state"))


def _card_locations(spark, base_dir):
    cards = C.distinct_cards(Tables(spark, base_dir).cards.select(
        "run_id", "seq", "text", "company_text", "location_text", "search_location", "zipcode"))
    return C.parse_card_fields(cards)


def with_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country of each card from its search code and parsed location."""
    return _card_locations(spark, base_dir).select(
        "run_id", "seq", places.country(F.col("zipcode"), F.col("location")).alias("country"))


def with_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published postal code of each card."""
    return _card_locations(spark, base_dir).select(
        "run_id", "seq", places.published_zip(F.col("zipcode"), F.col("location")).alias("zip"))


def extract_apply_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply control status and link of every captured detail page."""
    from jobsift.sources.pages import extract_apply_links as extract
    return extract(Tables(spark, base_dir).detail_pages).select("job_id", "captured_at", "status", "apply_href")


def unwrap_redirects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Found apply links with board redirects replaced by their targets."""
    from jobsift.sources.pages import extract_apply_links as extract
    links = extract(Tables(spark, base_dir).detail_pages).filter(F.col("status") == "found")
    return links.select("job_id", "captured_at", F.col("apply_href").alias("link"),
                        urls.redirect_target(F.col("apply_href")).alias("target"))


def classify_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply-URL class of every detail page's control."""
    from jobsift.sources.pages import extract_apply_links as extract
    links = extract(Tables(spark, base_dir).detail_pages)
    apply_url = F.when(F.col("status") == "found", urls.redirect_target(F.col("apply_href"))) \
        .otherwise(F.col("resolved_url"))
    easy = F.coalesce(F.col("control_text").contains(rules.EASY_APPLY), F.lit(False))
    return links.select("job_id", "captured_at", apply_url.alias("apply_url"),
                        urls.url_type(apply_url, easy).alias("job_url_type"))


def _search_cap(spark, base_dir):
    value = Tables(spark, base_dir).settings_row().get("total_run_limit")
    return rules.DEFAULT_SEARCH_CAP if value is None else value


def _location_cap(spark, base_dir):
    value = Tables(spark, base_dir).settings_row().get("jobs_per_location_limit")
    return rules.DEFAULT_LOCATION_CAP if value is None else value


def cap_per_search(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                   blocklist=None, n: int | None = None) -> DataFrame:
    """The first n accepted cards of each search, ranked by seq."""
    n = n if n is not None else _search_cap(spark, base_dir)
    acc = _dispositions(spark, base_dir, as_of, blocklist).accepted
    return caps.cap_per_search(acc, n).select("run_id", "seq", "search_id", "job_id",
                                               F.col("rank").cast("int").alias("rank"))


def cap_per_location(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                     blocklist=None, n: int | None = None) -> DataFrame:
    """Accepted cards of the radius searches admitted under the location cap."""
    n = n if n is not None else _location_cap(spark, base_dir)
    acc = _dispositions(spark, base_dir, as_of, blocklist).accepted
    return caps.cap_per_location(acc, Tables(spark, base_dir).searches, n).select(
        "run_id", "seq", "search_id", "job_id")
