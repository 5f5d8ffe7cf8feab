"""Accepted cards to postings, apply links and published position records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import ids, places, urls
from jobsift.operators.cards import fields_of_lines, with_clean_lines
from jobsift.sources.pages import extract_apply_links

POSTING_COLUMNS = ["run_id", "seq", "search_id", "candidate_id", "source_job_id", "title",
                   "company", "location", "zipcode", "url", "apply_url", "is_easy_apply",
                   "job_url_type"]


def latest_pages(detail_pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """The rows of ``detail_pages`` that hold the latest page of a job in ``jobs`` (job_id).

    Their keys are found from two narrow columns.  While the keys are few,
    Spark broadcasts them and pages stay where they lie; beyond that it first
    drops most other pages by a Bloom filter, so little HTML is shuffled.
    """
    keys = (detail_pages.select("job_id", "captured_at").join(jobs.select("job_id").distinct(), "job_id", "left_semi")
            .groupBy("job_id").agg(F.max("captured_at").alias("captured_at")))
    return detail_pages.join(keys, ["job_id", "captured_at"], "left_semi")


def latest_apply_links(detail_pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Apply control on the latest detail page (largest ``captured_at``) of each job in ``jobs``; no other page is parsed."""
    links = extract_apply_links(latest_pages(detail_pages, jobs))
    return (links.groupBy("job_id")
            .agg(F.max_by(F.struct("captured_at", "status", "apply_href", "resolved_url",
                                   "control_text"), F.col("captured_at")).alias("p"))
            .select("job_id", "p.*"))


def apply_url_from_links(listing: F.Column, status: F.Column, href: F.Column,
                         resolved: F.Column) -> F.Column:
    """Apply URL of a non-Easy-Apply job from its latest page's control."""
    clicked = F.when(F.coalesce(resolved.startswith("http"), F.lit(False)), resolved)
    return (F.when(status == F.lit("found"), urls.redirect_target(href))
            .when(status == F.lit("no_href"), F.coalesce(clicked, listing))
            .otherwise(listing))


def build_postings(accepted: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Accepted cards (with text and selector values) to postings.

    Easy Apply jobs keep the listing URL; others take the link of their
    latest detail page, unwrapped, or the listing URL when there is none.
    ``captured_at`` is kept for ordering by later jobs.
    """
    title, company, location = fields_of_lines(F.col("lines"), F.col("company_text"),
                                               F.col("location_text"), F.col("search_location"))
    base = with_clean_lines(accepted).select(
        "run_id", "seq", "search_id", "candidate_id", "captured_at",
        F.col("job_id").alias("source_job_id"),
        title.alias("title"), company.alias("company"), location.alias("location"),
        "zipcode",
        ids.listing_url(F.col("job_id")).alias("url"),
        F.coalesce(F.col("text").contains(rules.EASY_APPLY), F.lit(False)).alias("is_easy_apply"))
    # The parsed links are joined without a hint: AQE sees their real size at
    # run time and broadcasts them when small, shuffling otherwise.
    needed = base.filter(~F.col("is_easy_apply")).select(F.col("source_job_id").alias("job_id"))
    # A link is unwrapped and classed once for each job, not for each of its postings.
    listing = ids.listing_url(F.col("job_id"))
    links = (latest_apply_links(detail_pages, needed)
             .select(F.col("job_id").alias("source_job_id"), apply_url_from_links(
                 listing, F.col("status"), F.col("apply_href"), F.col("resolved_url")).alias("link"))
             .withColumn("link_type", urls.url_type(F.col("link"), F.lit(False))))
    joined = base.join(links, "source_job_id", "left")
    linked = ~F.col("is_easy_apply") & F.col("link_type").isNotNull()
    return (joined.withColumns({
        "apply_url": F.when(linked, F.col("link")).otherwise(F.col("url")),
        "job_url_type": F.when(linked, F.col("link_type")).otherwise(urls.url_type(F.col("url"), F.col("is_easy_apply")))})
            .select(*POSTING_COLUMNS, "captured_at"))


def _job_url():
    apply_url = F.col("apply_url")
    external = ~(apply_url.isNull() | (apply_url == F.lit("")) | apply_url.contains(rules.LISTING_MARKER))
    return F.when(external, apply_url).otherwise(F.col("url"))


def to_positions(postings: DataFrame) -> DataFrame:
    """The 14-field published record per posting (plus run_id and seq)."""
    city, state = places.city_state(F.col("location"))
    job_url = _job_url()
    return postings.select(
        "run_id", "seq", "title", F.col("company").alias("company_name"), "location",
        city.alias("city"), state.alias("state"),
        places.published_zip(F.col("zipcode"), F.col("location")).alias("zip"),
        places.country(F.col("zipcode"), F.col("location")).alias("country"),
        job_url.alias("job_url"), job_url.alias("apply_url"),
        F.lit(rules.SOURCE_NAME).alias("source"),
        F.col("source_job_id").alias("source_uid"), "source_job_id",
        F.lit("open").alias("status"), "job_url_type")


def to_position_rows(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Database position rows: raw postal code, code-length country, audit times."""
    from jobsift.operators.dispositions import ts_literal
    city, state = places.city_state(F.col("location"))
    stamp = ts_literal(as_of)
    return postings.select(
        "run_id", "seq", "title", F.col("company").alias("company_name"), "location",
        city.alias("city"), state.alias("state"),
        F.col("zipcode").alias("zip"),
        places.country_by_code_length(F.col("zipcode")).alias("country"),
        _job_url().alias("job_url"),
        F.lit(rules.SOURCE_NAME).alias("source"),
        F.col("source_job_id").alias("source_uid"),
        F.lit("open").alias("status"), "job_url_type",
        stamp.alias("created_at"), stamp.alias("updated_at"))
