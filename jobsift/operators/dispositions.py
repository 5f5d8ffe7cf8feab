"""Card dispositions: the run's order of checks, restated as set operations.

Within a run, in ``seq`` order, the first rule that applies wins:

``no_id``      the card names no job id;
``duplicate``  the id appeared earlier in the same search, is in recent
               history, or was accepted earlier in the run;
``title_miss`` the candidate's title filters do not match the text;
``blocked``    the text contains a blocklisted word;
``accepted``   otherwise.

Only the first sighting of a job in a search can be anything but a
duplicate, so the checks run on those first sightings (one row per search
and job), and the run-level winner is the smallest eligible ``seq`` per run
and job.  Both are partial aggregates over narrow rows, so a job that floods a
run is combined on the map side instead of landing whole in one task, and
texts are fetched for accepted cards only.  Every card
then takes its disposition from one equi-join on (search_id, job_id); a
search spans at most a thousand results, so that key cannot grow hot.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import ids, text as tx
from jobsift.operators.cards import first_seen, title_patterns
from jobsift.sinks.tables import write_snapshot
from jobsift.tables import broadcast_if_small, on_days

NO_ID, DUPLICATE, TITLE_MISS, BLOCKED, ACCEPTED = (
    "no_id", "duplicate", "title_miss", "blocked", "accepted")

PARTS = 32  # into which the searches of a run are dealt to find each job's winner

# Card columns carried with each first sighting, enough to build a posting.
CARRIED = ["run_id", "seq", "candidate_id", "text", "company_text", "location_text",
           "search_location", "zipcode", "captured_at"]


def ts_literal(value: dt.datetime):
    """A TIMESTAMP_NTZ literal (compares with naive columns without casts)."""
    return F.lit(value).cast("timestamp_ntz")


def seen_ids(history: DataFrame, as_of: dt.datetime, days: int = rules.HISTORY_DAYS) -> DataFrame:
    """Distinct job ids stored in history within ``days`` before ``as_of`` (inclusive).

    The range filter reaches the Parquet scan as pushed filters.  Of a history
    stored by day, only the days of the range are read.
    """
    lo = as_of - dt.timedelta(days=days)
    return (on_days(history, lo, as_of)
            .filter((F.col("date_extracted") >= ts_literal(lo))
                    & (F.col("date_extracted") <= ts_literal(as_of)))
            .select("job_id").distinct())


def keyed_cards(cards: DataFrame) -> DataFrame:
    """Cards with ``job_id``; the id inputs are dropped once used."""
    return (cards.withColumn("job_id", ids.job_id(F.col("data_job_id"), F.col("hrefs")))
            .drop("data_job_id", "hrefs"))


class Dispositions(NamedTuple):
    cards: DataFrame      # one row per distinct card with its disposition
    accepted: DataFrame   # accepted cards with the columns in CARRIED


def first_sightings(keyed: DataFrame, profiles: DataFrame, blocklist) -> DataFrame:
    """First sighting per (search_id, job_id) with what its text passes: ``title_ok`` and ``blocked``.

    It is written, so that later steps read only the columns they need.
    """
    firsts = first_seen(keyed.filter(F.col("job_id").isNotNull())
                        .select("search_id", "job_id", *CARRIED), ["search_id", "job_id"])
    flagged = (firsts.join(broadcast_if_small(title_patterns(profiles)), "candidate_id", "left")
               .withColumns({"title_ok": tx.matches_title_filters(F.col("text"), F.col("title_pattern")),
                             "blocked": tx.hits_blocklist(F.col("text"), blocklist)})
               .drop("title_pattern"))
    return write_snapshot(flagged, "first_sightings")


def with_winners(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """The ids and checks of ``firsts`` with ``seen`` and ``accepted_seq``, the run's first eligible sighting of the job.

    ``seen`` holds job ids seen by every run, or (run_id, job_id) pairs when
    each run has its own seen set.  A run's searches are dealt into
    :data:`PARTS` parts.  Each part of a job's sightings is one row before the
    job is looked up and its parts are compared, so the sightings of a promoted
    job never meet in one task.
    """
    part = F.pmod(F.xxhash64("search_id"), F.lit(PARTS)).alias("part")
    narrow = firsts.select("run_id", "search_id", "job_id", "seq", "title_ok", "blocked", part)
    seen_keys = ["run_id", "job_id"] if "run_id" in seen.columns else ["job_id"]
    eligible = F.when(F.col("title_ok") & ~F.col("blocked"), F.col("seq"))
    parts = (narrow.groupBy("run_id", "job_id", "part").agg(F.min(eligible).alias("first_eligible"))
             .join(seen.select(*seen_keys).distinct().withColumn("seen", F.lit(True)), seen_keys, "left")
             .withColumn("seen", F.coalesce("seen", F.lit(False))))
    earliest = F.min(F.when(~F.col("seen"), F.col("first_eligible"))).over(Window.partitionBy("run_id", "job_id"))
    winners = parts.select("run_id", "job_id", "part", "seen", earliest.alias("accepted_seq"))
    return narrow.join(winners, ["run_id", "job_id", "part"]).drop("part")


def decide(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """``first_disposition`` of every first sighting, with its ids and ``seq``."""
    acc = F.col("accepted_seq")
    verdict = (F.when(F.col("seen") | (acc.isNotNull() & (F.col("seq") > acc)), F.lit(DUPLICATE))
               .when(~F.col("title_ok"), F.lit(TITLE_MISS))
               .when(F.col("blocked"), F.lit(BLOCKED))
               .otherwise(F.lit(ACCEPTED)))
    return with_winners(firsts, seen).select("run_id", "search_id", "job_id", "seq", verdict.alias("first_disposition"))


def accepted_cards(firsts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The accepted first sightings with the columns of a posting; only they are looked up with their text."""
    taken = verdicts.filter(F.col("first_disposition") == F.lit(ACCEPTED)).select("search_id", "job_id")
    return firsts.join(taken, ["search_id", "job_id"], "left_semi").select("search_id", "job_id", *CARRIED)


def card_dispositions(cards: DataFrame, profiles: DataFrame, seen: DataFrame,
                      blocklist=None) -> Dispositions:
    """Dispositions of every distinct card, plus the accepted cards themselves."""
    blocklist = rules.DEFAULT_BLOCKLIST if blocklist is None else blocklist
    keyed = keyed_cards(cards.select("run_id", "seq", "search_id", "candidate_id", "data_job_id",
                                     "hrefs", *[c for c in CARRIED if c not in
                                                ("run_id", "seq", "candidate_id")]))
    firsts = first_sightings(keyed, profiles, blocklist)
    decisions = write_snapshot(decide(firsts, seen), "first_dispositions")
    slim_cols = ["run_id", "seq", "search_id", "candidate_id", "job_id"]
    with_id = keyed.filter(F.col("job_id").isNotNull()).select(*slim_cols)
    verdicts = decisions.select("search_id", "job_id", F.col("seq").alias("first_seq"),
                             "first_disposition")
    # Copies of a card share (search_id, job_id), so they meet in the join's
    # partitions and are dropped there without another shuffle.
    decided = (with_id.join(verdicts, ["search_id", "job_id"], "left")
               .dropDuplicates(["search_id", "job_id", "run_id", "seq"])
               .select(*slim_cols,
                       F.when(F.col("seq") == F.col("first_seq"), F.col("first_disposition"))
                       .otherwise(F.lit(DUPLICATE)).alias("disposition")))
    no_id = (keyed.filter(F.col("job_id").isNull()).select(*slim_cols)
             .dropDuplicates(["run_id", "seq"])
             .withColumn("disposition", F.lit(NO_ID)))
    all_cards = decided.unionByName(no_id)
    return Dispositions(all_cards, accepted_cards(firsts, decisions))
