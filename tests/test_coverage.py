"""Ranking by what is new, against taking one set after the other."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from jobsift.functions import ids
from jobsift.operators import coverage
from jobsift.operators.coverage import rank_by_new_items
from jobsift.plans import findings
from jobsift.session import cut_lineage
from jobsift.tables import Tables


def _one_by_one(sets):
    """``sets`` maps (owner, *key) to items; the ranked sets with their rank, size and new items."""
    out = {}
    for owner in {k[0] for k in sets}:
        own, covered, rank = {k: v for k, v in sets.items() if k[0] == owner}, set(), 0
        while own:
            best = min(own, key=lambda k: (-len(own[k] - covered), k))
            new = len(own[best] - covered)
            rank += 1
            out[best] = (rank if new else None, len(own[best]), new)
            covered |= own.pop(best)
    return out


def test_sets_that_share_items_and_tie(spark):
    draw = random.Random(3)
    sets = {(owner, n % 3, f"s{n}"): {draw.randrange(40) ** 2 // 40 for _ in range(draw.randrange(1, 14))}
            for owner in ("a", "b", "c") for n in range(25)}
    sets["a", 0, "copy"] = set(sets["a", 0, "s0"])
    rows = [(*key, item) for key, items in sets.items() for item in items]
    table = spark.createDataFrame(rows + rows[:30], "owner string, size int, name string, item int")
    got = rank_by_new_items(table, "owner", ["size", "name"], "item").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == _one_by_one(sets) and len(got) == len(sets)


def test_many_sets_of_one_owner_take_few_passes(spark, monkeypatch):
    """Each set shares items with the next, so that none is independent of the others."""
    passes = []
    monkeypatch.setattr(coverage, "cut_lineage", lambda df: passes.append(1) or cut_lineage(df))
    sets = {("a", n): {*range(n * 10, n * 10 + 12 + n % 5)} for n in range(60)}
    table = spark.createDataFrame([(*key, item) for key, items in sets.items() for item in items], "owner string, name int, item int")

    def ranked():
        return {tuple(r[:2]): tuple(r[2:]) for r in rank_by_new_items(table, "owner", ["name"], "item").collect()}

    assert ranked() == _one_by_one(sets) and len(passes) <= 5
    monkeypatch.setattr(coverage, "AT_ONCE", 7)
    assert ranked() == _one_by_one(sets)


def test_no_sets(spark):
    empty = spark.createDataFrame([], "owner string, name string, item int")
    assert rank_by_new_items(empty, "owner", ["name"], "item").count() == 0


def test_search_ranking(spark, sf001):
    t = Tables(spark, sf001)
    kinds = {s.search_id: (s.candidate_id, s.distance_miles, s.keyword, s.search_location) for s in t.searches.collect()}
    sets = defaultdict(set)
    for search, job in t.cards.select("search_id", ids.job_id(F.col("data_job_id"), F.col("hrefs"))).collect():
        if job is not None and search in kinds:
            sets[kinds[search]].add(job)
    got = {(r.candidate_id, r.distance_miles, r.keyword, r.search_location): (r.rank, r.jobs, r.new_jobs)
           for r in findings.search_ranking(spark, sf001).collect()}
    assert got == _one_by_one(sets)
