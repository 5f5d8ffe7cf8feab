"""Three-day suppression of repeated job sightings.

Per job, sightings in (captured_at, run_id, seq) order: the first is
accepted; a later one is accepted when it is more than the TTL after the last
accepted sighting, otherwise it is suppressed.  Repeats inside the period do
not extend it, so this is a recurrence on the last *accepted* time, not a
``lag``.

It is computed in rounds over the whole table.  Round ``r`` joins every
sighting to its job's last accepted sighting and, in one partial aggregate
per job, finds the next acceptance (the first sighting past last + TTL) and
the suppressed count (sightings after the last acceptance and within the
TTL).  Accepted sightings are more than a TTL apart, so the number of rounds
is bounded by the time span divided by the TTL, not by the data size.

A job with a third of all rows never meets in one task.  While the last
acceptances are few they are broadcast, and sightings are reduced where they
lie.  Beyond that the join shuffles, and the sightings of frequent jobs are
dealt into parts that are reduced one by one.

:func:`fold_new_sightings` continues an earlier result with further sightings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.session import cut_lineage
from jobsift.tables import broadcast_if_small

ACCEPTED_COLUMNS = ["job_id", "accepted_at", "run_id", "seq", "suppressed"]
FREQUENT = 1000  # a job with more than this fraction of all sightings is dealt into parts
PARTS = 32
# One row for each job: its acceptances, oldest first.  They are over a TTL apart, so they stay few.
MEMORY_SCHEMA = ("job_id string, accepted array<struct<accepted_at: timestamp_ntz, run_id: string, seq: bigint, "
                 "suppressed: bigint>>")


def _key():
    return F.struct("captured_at", "run_id", "seq")


def sightings(cards: DataFrame) -> DataFrame:
    """Distinct sightings with a job id: (job_id, captured_at, run_id, seq)."""
    from jobsift.functions import ids
    return (cards.select("run_id", "seq", "captured_at",
                         ids.job_id(F.col("data_job_id"), F.col("hrefs")).alias("job_id"))
            .filter(F.col("job_id").isNotNull())
            .dropDuplicates(["run_id", "seq"]))


def _beside_last(base: DataFrame, last: DataFrame, frequent: DataFrame, broadcast_rows: int) -> DataFrame:
    """Every sighting beside the row of its job in ``last``; with a ``part`` if the join has to shuffle."""
    if last.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return base.join(F.broadcast(last), "job_id")
    few = F.broadcast(frequent.withColumn("frequent", F.lit(True)))  # fewer than FREQUENT rows
    own = F.when(F.col("frequent"), F.pmod(F.xxhash64("run_id", "seq"), F.lit(PARTS))).otherwise(0).cast("int")
    every = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = base.join(few, "job_id", "left").withColumn("part", own).drop("frequent")
    return dealt.join(last.join(few, "job_id", "left").withColumn("part", F.explode(every)).drop("frequent"), ["job_id", "part"])


def dedupe_with_ttl(sights: DataFrame, ttl: dt.timedelta = dt.timedelta(days=rules.HISTORY_DAYS),
                    broadcast_rows: int = rules.BROADCAST_MAX_ROWS) -> DataFrame:
    """Accepted sightings with the number suppressed before the next acceptance."""
    base = cut_lineage(sights.select("job_id", "captured_at", "run_id", "seq"))
    first = cut_lineage(base.groupBy("job_id").agg(F.min_by(_key(), _key()).alias("k"), F.count(F.lit(1)).alias("n"))
                        .select("job_id", F.col("k.captured_at").alias("last_at"),
                                F.col("k.run_id").alias("last_run"), F.col("k.seq").alias("last_seq"), "n"))
    total = first.agg(F.sum("n")).first()[0] or 0
    frequent = first.filter(F.col("n") * FREQUENT > total).select("job_id")
    frontier = first.drop("n")
    last = ["job_id", "last_at", "last_run", "last_seq"]
    accepted_parts = []
    while not accepted_parts or frontier.limit(1).count():
        j = _beside_last(base, frontier, frequent, broadcast_rows)
        after_last = F.struct("captured_at", "run_id", "seq") > F.struct("last_at", "last_run", "last_seq")
        within = F.col("captured_at") <= F.col("last_at") + F.lit(ttl)
        in_parts = "part" in j.columns
        step = j.groupBy(*last, *["part"] * in_parts).agg(
            F.count_if(after_last & within).alias("suppressed"),
            F.min_by(_key(), F.when(~within, _key())).alias("nxt"))
        if in_parts:
            step = step.groupBy(*last).agg(F.sum("suppressed").alias("suppressed"), F.min("nxt").alias("nxt"))
        step = cut_lineage(step)
        accepted_parts.append(step.select(
            "job_id", F.col("last_at").alias("accepted_at"), F.col("last_run").alias("run_id"),
            F.col("last_seq").alias("seq"), F.col("suppressed").cast("bigint")))
        frontier = cut_lineage(step.filter(F.col("nxt").isNotNull()).select(
            "job_id", F.col("nxt.captured_at").alias("last_at"), F.col("nxt.run_id").alias("last_run"),
            F.col("nxt.seq").alias("last_seq")))
        # Only sightings from the new acceptance on can matter to later rounds.
        base = cut_lineage(_beside_last(base, frontier.select("job_id", "last_at"), frequent, broadcast_rows)
                           .filter("captured_at >= last_at").select(*base.columns))
    out = accepted_parts[0]
    for part in accepted_parts[1:]:
        out = out.unionByName(part)
    return out.select(*ACCEPTED_COLUMNS)


def fold_new_sightings(new: DataFrame, memory: DataFrame, sightings_since: Callable[[dt.datetime | None], DataFrame]) -> DataFrame:
    """The rows of ``memory`` (:data:`MEMORY_SCHEMA`) that ``new`` sightings change or add.

    A sighting changes nothing before the last acceptance that precedes it, so
    each job is folded again from there on.  ``sightings_since`` returns all
    sightings, new ones included, from the day of a time on (from the beginning
    for None).  Late sightings only move that day back.
    """
    at = lambda a: F.struct(a["accepted_at"].alias("captured_at"), a["run_id"].alias("run_id"), a["seq"].alias("seq"))
    starts = (new.groupBy("job_id").agg(F.min(_key()).alias("new"))
              .join(memory, "job_id", "left")
              .withColumn("before", F.filter(F.coalesce("accepted", F.array()), lambda a: at(a) <= F.col("new"))))
    again = F.try_element_at("before", F.lit(-1))
    starts = cut_lineage(starts.select(
        "job_id", F.when(again.isNull(), F.col("new")).otherwise(at(again)).alias("start"),
        F.slice("before", 1, F.greatest(F.size("before") - 1, F.lit(0))).alias("kept")))
    oldest = starts.agg(F.min("start").alias("s")).first()["s"]
    if oldest is None:
        return memory.limit(0)
    sights = (sightings_since(oldest["captured_at"]).join(broadcast_if_small(starts.select("job_id", "start")), "job_id")
              .filter(_key() >= F.col("start")))
    accepted = F.sort_array(F.collect_list(F.struct(*ACCEPTED_COLUMNS[1:])))
    folded = dedupe_with_ttl(sights).groupBy("job_id").agg(accepted.alias("accepted"))
    return starts.join(folded, "job_id").select("job_id", F.concat("kept", "accepted").alias("accepted"))


def daily_accepted(accepted: DataFrame) -> DataFrame:
    """Per calendar day of acceptance: accepted rows, distinct jobs, suppressed total."""
    return (accepted.groupBy(F.to_date("accepted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("accepted"),
                 F.count_distinct("job_id").alias("jobs"),
                 F.sum("suppressed").cast("bigint").alias("suppressed")))
