"""Named jobs that follow up on what was captured: what to apply to, what came of it, what failed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import ids, text as tx, urls
from jobsift.operators import applications as AP, cards as C, reports as R
from jobsift.operators.asof import latest_before
from jobsift.operators.coverage import rank_by_new_items
from jobsift.operators.dispositions import keyed_cards, ts_literal
from jobsift.plans.cards import _dispositions, _postings
from jobsift.sources import pages as S
from jobsift.sources.feed import rejected_responses
from jobsift.sources.profile_files import bad_files
from jobsift.sources.run_log import parse_lines, read_run_events
from jobsift.tables import Tables, broadcast_if_small

FIELD_INPUTS = ["text", "company_text", "location_text", "search_location"]


def _latest(cards: DataFrame, keys: list[str], *more) -> DataFrame:
    """The latest card per ``keys``, combined on the map side however often a job was shown."""
    rest = ["run_id", "seq", "captured_at", *FIELD_INPUTS]
    return (cards.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct("captured_at", "run_id", "seq")).alias("_card"), *more)
            .select("*", "_card.*").drop("_card"))


def application_queue(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                      blocklist=None) -> DataFrame:
    """Easy Apply jobs shown to each candidate that nobody has applied to in the last 48 hours.

    A job is judged by the candidate's latest card of it up to ``as_of``.
    """
    t = Tables(spark, base_dir)
    cards = keyed_cards(t.cards.filter(F.col("captured_at") <= ts_literal(as_of))).filter("job_id is not null")
    latest = _latest(cards, ["candidate_id", "job_id"]).filter(F.col("text").contains(rules.EASY_APPLY))
    recent = AP.recent_application_ids(t.applications, as_of).distinct()
    return (C.parse_card_fields(C.filter_unapplied(latest, blocklist)).join(recent, "job_id", "left_anti")
            .select("candidate_id", "job_id", "run_id", "seq", "captured_at", "title", "company",
                    ids.listing_url(F.col("job_id")).alias("url")))


def job_outcomes(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                 blocklist=None) -> DataFrame:
    """Every accepted job with its first posting and the applications made since then."""
    first = (_postings(spark, base_dir, as_of, blocklist).groupBy(F.col("source_job_id").alias("job_id"))
             .agg(F.min_by(F.struct("company", "job_url_type", F.col("captured_at").alias("accepted_at")),
                           F.struct("captured_at", "run_id", "seq")).alias("p"))
             .select("job_id", "p.*"))
    tries = (Tables(spark, base_dir).applications.filter("attempted").distinct()
             .select("job_id", "timestamp", "result"))
    counted = F.col("timestamp") >= F.col("accepted_at")
    return (first.join(tries, "job_id", "left")
            .groupBy("job_id", "company", "job_url_type", "accepted_at")
            .agg(F.count_if(F.coalesce(counted, F.lit(False))).alias("attempts"),
                 F.min(F.when(counted, F.col("timestamp"))).alias("first_attempt_at"),
                 F.coalesce(F.bool_or(counted & F.col("result")), F.lit(False)).alias("submitted")))


def application_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword and place, the applications to jobs that a search for them was the last to find.

    Applications that no known search explains are counted under null and null.
    """
    t = Tables(spark, base_dir)
    tries = t.applications.filter("attempted").distinct().select("job_id", "result", F.col("timestamp").alias("captured_at"))
    shown = (keyed_cards(t.cards.select("data_job_id", "hrefs", "captured_at", "run_id", "seq", "search_id")))
    credited = latest_before(tries, shown, "job_id", "captured_at", ["run_id", "seq"])
    kinds = t.searches.select("search_id", "keyword", "search_location")
    return (credited.select("job_id", "result", "found.search_id").join(kinds, "search_id", "left")
            .groupBy("keyword", "search_location")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("result").alias("submitted"),
                 F.count_distinct("job_id").alias("jobs")))


def apply_hosts(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                blocklist=None) -> DataFrame:
    """Per host that applications outside the board lead to: its jobs, its companies and its class."""
    postings = _postings(spark, base_dir, as_of, blocklist).filter(~F.col("is_easy_apply"))
    return (postings.groupBy(F.coalesce(urls.authority(F.col("apply_url")), F.lit("")).alias("host"))
            .agg(F.min("job_url_type").alias("job_url_type"), F.count_distinct("source_job_id").alias("jobs"),
                 F.count_distinct("company").alias("companies")))


def failed_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs whose processing failed and that no run has saved since."""
    return R.failed_jobs(read_run_events(Tables(spark, base_dir).log_lines))


def hidden_matches(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                   blocklist=None) -> DataFrame:
    """Fitting jobs that a candidate's own searches found but that only others were given."""
    t = Tables(spark, base_dir)
    cards = keyed_cards(t.cards.select("candidate_id", "data_job_id", "hrefs", "text", "captured_at")).filter("job_id is not null")
    pair = ["candidate_id", "job_id"]
    fits = (C.filter_blocklist(C.filter_titles(cards, t.profiles), blocklist)
            .groupBy(*pair).agg(F.min("captured_at").alias("found_at")))
    given = (_dispositions(spark, base_dir, as_of, blocklist).accepted.select(*pair)
             .unionByName(t.history.select(*pair)).filter("candidate_id is not null").distinct())
    others = given.groupBy("job_id").agg(F.sort_array(F.collect_set("candidate_id")).alias("credited_to"))
    return (fits.join(given, pair, "left_anti").join(others, "job_id", "left")
            .select(*pair, "found_at", F.coalesce("credited_to", F.array().cast("array<string>")).alias("credited_to")))


def reposted_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs that repeat an earlier one's title, company and location under a new id.

    Jobs without a known title or company are never taken for reposts.
    """
    opening = ["title", "company", "location"]
    cards = keyed_cards(Tables(spark, base_dir).cards).filter("job_id is not null")
    jobs = (C.parse_card_fields(_latest(cards, ["job_id"], F.min("captured_at").alias("first_seen_at")))
            .filter(~F.col("title").isin("", "unknown") & ~F.col("company").isin("", "unknown"))
            .select("job_id", "first_seen_at", *opening))
    # Most openings have one job; only the originals of the others are joined back.
    originals = (jobs.groupBy(*opening)
                 .agg(F.min(F.struct("first_seen_at", "job_id")).alias("o"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1").select(*opening, F.col("o.job_id").alias("original_job_id")))
    return (jobs.join(originals, opening).filter(F.col("job_id") != F.col("original_job_id"))
            .select("job_id", "original_job_id", "first_seen_at", *opening))


def search_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kind of search: the jobs it finds, and those that no other search of the run finds."""
    t = Tables(spark, base_dir)
    kind = ["candidate_id", "keyword", "search_location", "distance_miles"]
    found = (keyed_cards(t.cards.select("run_id", "search_id", "data_job_id", "hrefs"))
             .filter("job_id is not null").distinct())
    # The smallest and largest search of a job tell whether it has one only.
    own = (found.groupBy("run_id", "job_id")
           .agg(F.min("search_id").alias("search_id"), F.max("search_id").alias("last"))
           .filter("search_id = last").groupBy("search_id").agg(F.count(F.lit(1)).alias("own_jobs")))
    jobs = found.groupBy("search_id").agg(F.count(F.lit(1)).alias("jobs"))
    return (t.searches.select("search_id", *kind).distinct().join(jobs, "search_id").join(own, "search_id", "left")
            .groupBy(*kind).agg(F.count(F.lit(1)).alias("searches"), F.sum("jobs").alias("jobs"),
                                F.coalesce(F.sum("own_jobs"), F.lit(0)).alias("own_jobs")))


def search_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each candidate's kinds of search, ranked by the jobs they add to those ranked before.

    Kinds without a rank find nothing that the ranked ones miss, so they can be dropped.
    """
    t = Tables(spark, base_dir)
    found = (keyed_cards(t.cards.select("search_id", "data_job_id", "hrefs"))
             .filter("job_id is not null").distinct())
    kind = ["distance_miles", "keyword", "search_location"]
    searches = t.searches.select("search_id", "candidate_id", *kind).distinct()
    ranked = rank_by_new_items(found.join(broadcast_if_small(searches), "search_id"), "candidate_id", kind, "job_id")
    return ranked.select("candidate_id", "keyword", "search_location", "distance_miles", "rank",
                         F.col("items").alias("jobs"), F.col("new_items").alias("new_jobs"))


def selector_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how often each page selector was tried and how often it found its element."""
    t = Tables(spark, base_dir)

    def tries(rows: DataFrame, **found) -> DataFrame:
        made = F.array(*[F.struct(F.lit(name).alias("element"), F.coalesce(ok, F.lit(False)).alias("ok"))
                         for name, ok in found.items()])
        return (rows.select(F.to_date("captured_at").alias("day"), F.explode(made).alias("t"))
                .groupBy("day", "t.element")
                .agg(F.count(F.lit(1)).alias("tried"), F.count_if("t.ok").alias("found")))

    def filled(name: str):
        return tx.strip_ws(F.col(name)) != ""

    cards = tries(S.extract_cards(t.result_pages),
                  job_id=ids.job_id(F.col("data_job_id"), F.col("hrefs")).isNotNull(),
                  company=filled("company_text"), location=filled("location_text"))
    return cards.unionByName(tries(S.extract_apply_links(t.detail_pages).distinct(),  # a repeated page counts once
                                   apply=F.col("status").isin("found", "no_href")))


def rejected_input(spark: SparkSession, base_dir: str, profile_files: str,
                   as_of: dt.datetime = rules.EXPIRY_AS_OF, days: int = rules.HISTORY_DAYS) -> DataFrame:
    """How much input was turned away, by source and reason; ``profile_files`` is the folder of YAML profiles."""
    t = Tables(spark, base_dir)
    cutoff = ts_literal(as_of - dt.timedelta(days=days))
    no_id = (C.with_job_id(t.cards.select("run_id", "seq", "data_job_id", "hrefs"))
             .filter("job_id is null").select("run_id", "seq").distinct())
    rejected = {
        ("candidate_feed", None): rejected_responses(t.candidate_feed),
        ("log_lines", "unparsed"): parse_lines(t.log_lines).filter(~F.coalesce("parsed", F.lit(False))),
        ("profiles", "unparsed"): bad_files(spark, profile_files),
        ("cards", "no_id"): no_id,
        ("history", "expired"): t.history.filter(F.col("date_extracted") < cutoff),
    }
    counts = None
    for (source, reason), rows in rejected.items():
        part = rows.select(F.lit(source).alias("source"), (F.lit(reason) if reason else F.col("reason")).alias("reason"))
        part = part.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
