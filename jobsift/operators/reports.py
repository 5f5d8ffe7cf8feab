"""Run reports: yields, summaries, funnels, run-log rows, retries and errors.

All are grouped aggregates with map-side combining; windows run only over
already-aggregated rows (one per run and step) or are rank-limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import ids


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def search_yield(accepted: DataFrame, searches: DataFrame) -> DataFrame:
    """Accepted counts per run > candidate > location > search, as one rollup."""
    meta = searches.select("search_id", "run_id", "candidate_id", "search_location")
    rows = accepted.select("search_id").join(meta, "search_id")
    level = (F.when(F.grouping_id() == 15, F.lit("total"))
             .when(F.grouping_id() == 7, F.lit("run"))
             .when(F.grouping_id() == 3, F.lit("candidate"))
             .when(F.grouping_id() == 1, F.lit("location"))
             .otherwise(F.lit("search")))
    return (rows.rollup("run_id", "candidate_id", "search_location", "search_id")
            .agg(F.count(F.lit(1)).alias("accepted"), level.alias("level"))
            .select("level", "run_id", "candidate_id", "search_location", "search_id", "accepted"))


def run_summary(postings: DataFrame) -> DataFrame:
    """Per run: totals and the links of its postings in seq order.

    ``links`` is the report's own column, one entry per posting of the run;
    per-search caps bound it.  It is built by a partial ``collect_list``
    (combined per map task) and sorted once per run.
    """
    link = F.when(F.coalesce(F.col("apply_url"), F.lit("")) == F.lit(""), F.col("url")) \
        .otherwise(F.col("apply_url"))
    agg = postings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("is_easy_apply")).alias("easy_apply"),
        F.sort_array(F.collect_list(F.struct(F.col("seq"), link.alias("link")))).alias("_links"))
    return agg.select("run_id", "total", "easy_apply",
                      (F.col("total") - F.col("easy_apply")).alias("other"),
                      F.transform("_links", lambda s: s["link"]).alias("links"))


def event_counters(events: DataFrame) -> DataFrame:
    """Per run: page, failure, error, warning, retry and save counts, first and last time."""
    ev, lv = F.col("event"), F.col("level")
    return events.groupBy("run_id").agg(
        _count_if(ev == "page_loaded").alias("pages"),
        _count_if(ev == "job_failed").alias("failed"),
        _count_if(lv == "ERROR").alias("errors"),
        _count_if(lv == "WARNING").alias("warnings"),
        _count_if(ev == "retry").alias("retries"),
        _count_if(ev == "job_saved").alias("saved"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def run_funnel(dispositions: DataFrame, events: DataFrame) -> DataFrame:
    """Per run: cards found, saved, skipped and without id, plus log counters."""
    d = F.col("disposition")
    cards = dispositions.groupBy("run_id").agg(
        _count_if(F.col("job_id").isNotNull()).alias("found"),
        _count_if(d == "accepted").alias("saved"),
        _count_if(d.isin("duplicate", "title_miss", "blocked")).alias("skipped"),
        _count_if(d == "no_id").alias("no_id"))
    logs = event_counters(events).drop("saved")
    seconds = (F.col("last_ts") - F.col("first_ts")).cast("interval second").cast("decimal(18,6)")
    minutes = seconds.cast("double") / 60
    out = cards.join(logs, "run_id", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("found", "saved", "skipped", "no_id", "pages", "failed", "errors", "warnings", "retries")],
        minutes.cast("double").alias("minutes"))


def build_run_log(events: DataFrame) -> DataFrame:
    """One run-log row per run folded from its events; no run_end means interrupted."""
    ev, lv = F.col("event"), F.col("level")

    def seq_if(cond):
        return F.when(cond, F.col("seq"))

    agg = events.groupBy("run_id").agg(
        F.min_by("ts", seq_if(ev == "run_start")).alias("first_start"),
        F.min("ts").alias("min_ts"),
        F.max_by("ts", seq_if(ev == "run_end")).alias("finished_at"),
        F.max_by("message", seq_if(ev == "run_end")).alias("end_message"),
        _count_if(ev == "run_end").alias("ends"),
        _count_if(ev == "job_saved").alias("records_processed"),
        F.max_by("message", seq_if(lv == "ERROR")).alias("last_error"),
        _count_if(ev == "search_start").alias("searches"),
        _count_if(ev == "page_loaded").alias("pages"),
        _count_if(lv == "ERROR").alias("errors"),
        _count_if(lv == "WARNING").alias("warnings"))
    status = F.when(F.col("ends") == 0, F.lit("interrupted")).otherwise(
        F.nullif(F.regexp_extract(F.col("end_message"), r"status=(\S+)", 1), F.lit("")))
    return agg.select(
        "run_id", status.alias("status"),
        F.coalesce("first_start", "min_ts").alias("started_at"),
        "finished_at", "records_processed",
        F.substring("last_error", 1, rules.ERROR_SUMMARY_CHARS).alias("error_summary"),
        F.struct("searches", "pages", "errors", "warnings").alias("metadata"))


def retries_by_step(events: DataFrame) -> DataFrame:
    """Retry counts per run and step, ranked highest first, ties by first seq."""
    per_step = (events.filter((F.col("event") == "retry") & F.col("step").isNotNull())
                .groupBy("run_id", "step")
                .agg(F.count(F.lit(1)).alias("retries"), F.min("seq").alias("first_seq")))
    w = Window.partitionBy("run_id").orderBy(F.col("retries").desc(), F.col("first_seq"))
    return per_step.withColumn("rank", F.row_number().over(w).cast("int"))


def recent_errors(events: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` errors of each run, oldest first, messages cut to 80 characters.

    The descending rank filter is planned as a group limit, so each task
    keeps at most ``k`` rows per run before the final window.
    """
    errs = events.filter(F.col("level") == "ERROR")
    last = errs.withColumn("_r", F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.col("seq").desc()))).filter(F.col("_r") <= k)
    return last.select(
        "run_id",
        F.row_number().over(Window.partitionBy("run_id").orderBy("seq")).cast("int").alias("rank"),
        "seq", "ts", "exception_type",
        F.substring("message", 1, rules.RECENT_ERROR_CHARS).alias("message"))


def failed_jobs(events: DataFrame) -> DataFrame:
    """Jobs that failed and were not saved since, with their last failure and how often they failed since the last save.

    Events count in the order of time, run and line, over all runs.
    """
    when = F.struct("ts", "run_id", "seq")
    of_jobs = events.filter(F.col("job_id").isNotNull() & F.col("event").isin("job_failed", "job_saved"))
    failed = F.col("event") == "job_failed"
    last = (of_jobs.groupBy("job_id")
            .agg(F.max(F.when(~failed, when)).alias("saved"), F.max(F.when(failed, when)).alias("failed"))
            .filter(F.col("failed").isNotNull() & (F.col("saved").isNull() | (F.col("failed") > F.col("saved"))))
            .select("job_id", "saved"))
    since = of_jobs.filter(failed).join(last, "job_id").filter(F.col("saved").isNull() | (when > F.col("saved")))
    return (since.groupBy("job_id")
            .agg(F.max_by(F.struct("run_id", "step", "exception_type", F.col("ts").alias("failed_at")), when).alias("f"),
                 F.count(F.lit(1)).alias("failures"))
            .select("job_id", "f.*", "failures", ids.listing_url(F.col("job_id")).alias("url")))
