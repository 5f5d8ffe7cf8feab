"""Dispositions of a whole run in which both caps are in force.

A job cut by a cap isn't seen: a later search may still take it.  So what a
card gets depends on the cards accepted before it.  Each pass decides all
cards against the acceptances of the pass before; a decision rests on
smaller ``seq`` only, so the decisions that no longer change are those of a
run that goes card by card.  Passes work on the ids of cards that every
other check lets through, never on their texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.operators.dispositions import (
    ACCEPTED, BLOCKED, DUPLICATE, NO_ID, TITLE_MISS, CARRIED, Dispositions, accepted_cards, first_sightings, keyed_cards, with_winners)
from jobsift.session import cut_lineage

CAPPED = "capped"


def _with_groups(keyed: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search of a run with its first card and its location group; unknown searches are their own group."""
    # A group goes by its smallest search id, since it is carried along with every card.
    group = Window.partitionBy("candidate_id", "keyword", "search_location")
    groups = searches.select("search_id", F.min("search_id").over(group).alias("g")).distinct()
    return (keyed.groupBy("run_id", "search_id").agg(F.min("seq").alias("opened"))
            .join(groups, "search_id", "left")
            .select("run_id", "search_id", "opened", F.coalesce("g", "search_id").alias("location_group")))


def _closed(accepted: DataFrame, opened: DataFrame, per_location: int) -> DataFrame:
    """Searches that began after their location group had ``per_location`` accepted cards."""
    group = Window.partitionBy("run_id", "location_group").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    cards = accepted.select("run_id", "location_group", "seq", F.lit(None).cast("string").alias("search_id"))
    starts = opened.select("run_id", "location_group", F.col("opened").alias("seq"), "search_id")
    return (cards.unionByName(starts)
            .withColumn("before", F.count_if(F.col("search_id").isNull()).over(group))
            .filter(F.col("search_id").isNotNull() & (F.col("before") >= per_location)).select("run_id", "search_id"))


def accept_under_caps(eligible: DataFrame, opened: DataFrame, per_search: int, per_location: int) -> DataFrame:
    """The cards of ``eligible`` (run_id, seq, search_id, job_id) that a run with caps accepts."""
    opened = cut_lineage(opened)
    eligible = cut_lineage(eligible.join(opened.drop("opened"), ["run_id", "search_id"]))
    place = F.row_number().over(Window.partitionBy("run_id", "search_id").orderBy("seq"))
    accepted, state = eligible.limit(0), None
    while True:
        taken = accepted.groupBy("run_id", "job_id").agg(F.min("seq").alias("taken"))
        accepted = cut_lineage(
            eligible.join(taken, ["run_id", "job_id"], "left")
            .filter(F.col("taken").isNull() | (F.col("taken") >= F.col("seq"))).drop("taken")
            .join(_closed(accepted, opened, per_location), ["run_id", "search_id"], "left_anti")
            .withColumn("place", place).filter(F.col("place") <= per_search).select(*eligible.columns))
        found = accepted.agg(F.count(F.lit(1)), F.sum(F.xxhash64("run_id", "seq").cast("decimal(38,0)"))).first()
        if found == state:
            return accepted
        state = found


def cap_dispositions(cards: DataFrame, profiles: DataFrame, seen: DataFrame, searches: DataFrame,
                     per_search: int, per_location: int, blocklist=None) -> Dispositions:
    """One disposition per distinct card, and the accepted cards; those that only a cap keeps out are ``capped``.

    A search accepts at most ``per_search`` cards, and none if its location
    group had ``per_location`` accepted ones before the search's first card.
    """
    blocklist = rules.DEFAULT_BLOCKLIST if blocklist is None else blocklist
    keyed = keyed_cards(cards.select("search_id", "data_job_id", "hrefs", *CARRIED))
    sightings = first_sightings(keyed, profiles, blocklist)
    firsts = cut_lineage(with_winners(sightings, seen).drop("accepted_seq"))
    eligible = firsts.filter("not seen and title_ok and not blocked").select("run_id", "search_id", "job_id", "seq")
    accepted = accept_under_caps(eligible, _with_groups(keyed, searches), per_search, per_location)
    taken = accepted.groupBy("run_id", "job_id").agg(F.min("seq").alias("taken"))
    decided = (firsts.join(taken, ["run_id", "job_id"], "left")
               .select("run_id", "search_id", "job_id", "seq",
                       F.when(F.col("seen") | (F.col("taken") < F.col("seq")), DUPLICATE)
                       .when(~F.col("title_ok"), TITLE_MISS)
                       .when(F.col("blocked"), BLOCKED)
                       .when(F.col("taken") == F.col("seq"), ACCEPTED)
                       .otherwise(CAPPED).alias("first_disposition")))
    ids = ["run_id", "seq", "search_id", "candidate_id", "job_id"]
    # The join sorts by its keys in this order, and numbers are compared fastest.
    every = (keyed.select(*ids).distinct().join(decided, ["seq", "job_id", "search_id", "run_id"], "left")
            .select(*ids, F.when(F.col("job_id").isNull(), NO_ID)
                    .otherwise(F.coalesce("first_disposition", F.lit(DUPLICATE))).alias("disposition")))
    return Dispositions(every, accepted_cards(sightings, decided))
