"""What must not change with the size or the layout of a table, and input that used to stop a job."""

import json
import os

import pytest
from pyspark.sql import functions as F

from jobsift.operators.ordering import global_index
from jobsift.plans import batch, profiles
from jobsift.session import work_path
from jobsift.sources import html


def rows(df):
    return sorted(map(str, df.collect()))


def test_numbers_are_given_once_in_a_million_rows(spark):
    table = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("x"), 20).alias("more"))
    found = global_index(table, ["key", "id"], "n").agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(found) == (1_000_000, 0, 999_999)


def test_search_plan_has_gapless_numbers(spark, sf001):
    plan = profiles.search_grid(spark, sf001)
    assert sorted(r[0] for r in plan.select("search_order").collect()) == list(range(plan.count()))


class NoAnswer:
    """A made-up backend that never answers."""

    def send(self, payload, bulk, run_id):
        raise TimeoutError


def test_expired_rows_are_counted(spark, sf001):
    path = work_path(spark, "history")
    kept = batch.expire_history(spark, sf001, path=path)
    counts = {r.name: r.value for r in spark.read.parquet(f"{path}_counts").collect()}
    everything = spark.read.parquet(f"{sf001}/history.parquet").count()
    assert counts == {"expired": everything - kept.count(), "kept": kept.count()}


def test_deep_pages_and_bad_links():
    page = "<p>" * 3000 + '<section class="job-details"><a class="apply-button" href="https://[x/apply">Go' + "<b>" * 3000 + "!"
    assert html.apply_control(page, "https://a.example/x") == ("found", "https://[x/apply", "Go!")
    assert html.render_text(html.parse(page)) == "Go!"
    assert html.resolve_link("https://a.example/x/y", "https://b.example/apply?") == "https://b.example/apply?"
    assert html.resolve_link("https://a.example/x/y", "z") == "https://a.example/x/z"
