"""Whole-batch jobs: the extraction run, its sinks and its reports.

``run_extraction`` is the end-to-end flow of one batch of captured cards:
dispositions, caps, postings with apply links and classes, the next history
snapshot, the CSV export, the published positions and the run summary.  The
other functions are its steps as standalone jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.operators import history as H, postings as P, reports as R
from jobsift.operators.capped_run import cap_dispositions
from jobsift.operators.dispositions import card_dispositions as dispose, seen_ids
from jobsift.session import work_path
from jobsift.sinks import publish as pub, tables as sinks
from jobsift.sinks.ledger import publish_runs
from jobsift.tables import Tables

CSV_COLUMNS = ["source_job_id", "title", "company", "location", "zipcode", "board_url", "apply_url",
               "date_extracted", "is_non_easy_apply", "job_url_type"]


def _batch(spark, base_dir, as_of, blocklist):
    t = Tables(spark, base_dir)
    d = dispose(t.cards, t.profiles, seen_ids(t.history, as_of), blocklist)
    return t, d


def _postings(spark, base_dir, as_of, blocklist):
    t, d = _batch(spark, base_dir, as_of, blocklist)
    return t, d, P.build_postings(d.accepted, t.detail_pages)


def csv_rows(postings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Postings in the ten-column export layout (Easy Apply flag inverted)."""
    return postings.select(
        "source_job_id", "title", "company", "location", "zipcode",
        F.col("url").alias("board_url"), "apply_url",
        F.lit(as_of).cast("timestamp_ntz").alias("date_extracted"),
        (~F.col("is_easy_apply")).alias("is_non_easy_apply"), "job_url_type")


def export_csv(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
               blocklist=None, path: str | None = None) -> DataFrame:
    """Append the batch's postings to the CSV export folder; returns the rows appended."""
    _, _, postings = _postings(spark, base_dir, as_of, blocklist)
    rows = sinks.write_snapshot(csv_rows(postings, as_of), "csv_rows")
    target = path or sinks.new_table_path(spark, "csv_export")
    sinks.export_csv(rows, target)
    return rows


def search_yield(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                 blocklist=None) -> DataFrame:
    """Accepted counts rolled up over run, candidate, location and search."""
    t, d = _batch(spark, base_dir, as_of, blocklist)
    return R.search_yield(d.accepted, t.searches)


def run_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                blocklist=None) -> DataFrame:
    """Per run: postings, Easy Apply and other counts, and the ordered links."""
    _, _, postings = _postings(spark, base_dir, as_of, blocklist)
    return R.run_summary(postings)


def quarantine(accepted: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Accepted non-Easy-Apply jobs whose apply link cannot be resolved, with the page HTML."""
    jobs = (accepted.filter(~F.coalesce(F.col("text").contains(rules.EASY_APPLY), F.lit(False)))
            .select("job_id").distinct())
    latest = P.latest_apply_links(detail_pages, jobs)
    j = jobs.join(latest, "job_id", "left")
    resolved = F.coalesce(F.col("resolved_url").startswith("http"), F.lit(False))
    reason = (F.when(F.col("status").isNull(), F.lit("no_detail_page"))
              .when(F.col("status") == "no_control", F.lit("no_control"))
              .when((F.col("status") == "no_href") & ~resolved, F.lit("unresolved_click")))
    flagged = j.select("job_id", reason.alias("reason"), "captured_at").filter(F.col("reason").isNotNull())
    pages = detail_pages.select("job_id", "captured_at", "html")
    keys = flagged.filter(F.col("captured_at").isNotNull()).select("job_id", "captured_at")
    html = pages.join(keys, ["job_id", "captured_at"], "left_semi")
    return flagged.join(html, ["job_id", "captured_at"], "left").select("job_id", "reason", "captured_at", "html")


def quarantine_unresolved(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                          blocklist=None, path: str | None = None) -> DataFrame:
    """Write the quarantine folder (partitioned by reason) and return it as read back."""
    t, d = _batch(spark, base_dir, as_of, blocklist)
    rows = quarantine(d.accepted, t.detail_pages)
    return sinks.write_snapshot(rows, "quarantine", path, partition_by=["reason"])


def expire_history(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.EXPIRY_AS_OF,
                   days: int = rules.HISTORY_DAYS, observation: Observation | None = None,
                   path: str | None = None) -> DataFrame:
    """Write the unexpired history rows as a new snapshot, and the count of the others beside it."""
    obs = observation or Observation("expire_history")
    kept = H.expire_history(Tables(spark, base_dir).history, as_of, days, obs)
    return sinks.write_history(kept, path, obs)


def history_refresh(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                    blocklist=None, observation: Observation | None = None,
                    path: str | None = None) -> DataFrame:
    """The next history snapshot after this batch, written to a new folder."""
    t, _, postings = _postings(spark, base_dir, as_of, blocklist)
    obs = observation or Observation("history_refresh")
    nxt = H.history_refresh(t.history, postings, H.run_starts(t.cards), as_of, obs)
    return sinks.write_history(nxt.select(*H.HISTORY_LAYOUT), path, obs)


def positions_feed(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                   blocklist=None, transport=None) -> DataFrame:
    """Published records of the batch's postings, sent in bulk; receipts and resends are written."""
    _, _, postings = _postings(spark, base_dir, as_of, blocklist)
    positions = sinks.write_snapshot(P.to_positions(postings), "positions")
    transport = transport or pub.FolderTransport(work_path(spark, "outbox"))
    receipts = sinks.write_snapshot(pub.publish(positions, transport), "receipts")
    sinks.write_snapshot(pub.undelivered(positions, receipts), "resend")
    return positions.drop("run_id", "seq")


def publish_positions(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                      blocklist=None, transport=None) -> DataFrame:
    """Send the batch's position records and return one receipt per row."""
    _, _, postings = _postings(spark, base_dir, as_of, blocklist)
    positions = sinks.write_snapshot(P.to_positions(postings), "positions")
    transport = transport or pub.FolderTransport(work_path(spark, "outbox"))
    receipts = sinks.write_snapshot(pub.publish(positions, transport), "receipts")
    sinks.write_snapshot(pub.undelivered(positions, receipts), "resend")
    return receipts


def close_positions(positions: DataFrame, detail_pages: DataFrame, cards: DataFrame, as_of: dt.datetime,
                    path: str | None = None) -> DataFrame:
    """Write the positions table with dead jobs closed as a new snapshot, and the number closed beside it."""
    closed = Observation("close_positions")
    rows = H.close_positions(positions, detail_pages, cards, as_of).observe(closed, F.count("closed_at").alias("closed"))
    return sinks.write_counted(rows, "positions", closed, path)


def delivery_ledger(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                    blocklist=None, transport=None, ledger: str | None = None) -> DataFrame:
    """Publish the runs that ``ledger`` lacks, with what earlier ones could not deliver; returns the ledger.

    Name the same ``ledger`` folder in every call: nothing that the backend
    has received is then sent again.
    """
    t, _, postings = _postings(spark, base_dir, as_of, blocklist)
    transport = transport or pub.FolderTransport(work_path(spark, "outbox"))
    return publish_runs(P.to_positions(postings), H.run_starts(t.cards), transport, ledger or work_path(spark, "ledger"))


def run_extraction(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.DEFAULT_AS_OF,
                   blocklist=None, transport=None, dispositions_path: str | None = None,
                   ledger: str | None = None) -> DataFrame:
    """The whole run for one batch; returns the capped postings.

    Sinks written under the checkpoint root: dispositions, postings, the next
    history snapshot, the CSV export, positions with receipts and resends,
    and the run summary.  A job cut by a cap is ``capped``: a later search of
    the same run may still take it, or else the next run.  With a ``ledger``
    folder, positions are published by it instead of with receipts: what
    earlier runs could not deliver goes out again, and nothing twice.
    """
    t = Tables(spark, base_dir)
    s = t.settings_row()
    search_cap = rules.DEFAULT_SEARCH_CAP if s.get("total_run_limit") is None else s["total_run_limit"]
    loc_cap = (rules.DEFAULT_LOCATION_CAP if s.get("jobs_per_location_limit") is None
               else s["jobs_per_location_limit"])
    d = cap_dispositions(t.cards, t.profiles, seen_ids(t.history, as_of), t.searches, search_cap, loc_cap, blocklist)
    sinks.write_snapshot(d.cards, "dispositions", dispositions_path)
    postings = sinks.write_snapshot(P.build_postings(d.accepted, t.detail_pages), "postings")
    sinks.write_history(H.history_refresh(t.history, postings, H.run_starts(t.cards), as_of))
    sinks.export_csv(csv_rows(postings, as_of), sinks.new_table_path(spark, "csv_export"))
    positions = sinks.write_snapshot(P.to_positions(postings), "positions")
    transport = transport or pub.FolderTransport(work_path(spark, "outbox"))
    if ledger:
        publish_runs(positions, H.run_starts(t.cards), transport, ledger)
    else:
        receipts = sinks.write_snapshot(pub.publish(positions, transport), "receipts")
        sinks.write_snapshot(pub.undelivered(positions, receipts), "resend")
    sinks.write_snapshot(R.run_summary(postings), "run_summary")
    return postings.select(*P.POSTING_COLUMNS)


def scheduled_run(spark: SparkSession, base_dir: str, as_of: dt.datetime = rules.SCHEDULE_AS_OF,
                  run_as_of: dt.datetime = rules.DEFAULT_AS_OF, workflow: int | None = None) -> DataFrame:
    """Scheduler entry: due schedules, the extraction run, run log and next run times.

    Returns one row per due schedule with its new next run time and the
    number of postings the run produced.
    """
    from jobsift.functions import times
    from jobsift.plans.activity import due_schedules
    from jobsift.sources.run_log import read_run_events

    due = sinks.write_snapshot(due_schedules(spark, base_dir, as_of, workflow), "due_schedules")
    if due.limit(1).count() == 0:
        return due.select("id", F.lit(None).cast("string").alias("next_run_at"),
                          F.lit(None).cast("string").alias("last_run_at"),
                          F.lit(None).cast("bigint").alias("records_processed"))
    postings = run_extraction(spark, base_dir, run_as_of)
    t = Tables(spark, base_dir)
    sinks.write_snapshot(R.build_run_log(read_run_events(t.log_lines)), "run_log")
    produced = postings.agg(F.count(F.lit(1)).alias("records_processed"))
    stamp = F.lit(run_as_of).cast("timestamp_ntz")
    sched = t.schedules.join(due.select("id"), "id", "left_semi")
    nxt = sched.select("id", times.format_seconds(
        times.next_run(stamp, F.col("frequency"), F.col("interval_value"))).alias("next_run_at"),
        times.format_seconds(stamp).alias("last_run_at"))
    # One aggregated number: the run's posting count, reported on every due schedule.
    total = produced.first()["records_processed"]
    return nxt.withColumn("records_processed", F.lit(total).cast("bigint"))
