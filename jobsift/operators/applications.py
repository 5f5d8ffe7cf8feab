"""Application attempts: outcome totals, recent ids, page titles, stored answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.tables import broadcast_if_small

# Optional '(', one digit, ')', spaces, then the text from its first word character.
_TITLE_PART = r"(?U)\(?\d?\)?\s*(\w.*)"


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp_ntz")


def application_totals(applications: DataFrame) -> DataFrame:
    """Per candidate: attempted, submitted, skipped and failed (exact repeats once)."""
    a, r = F.col("attempted"), F.col("result")
    rows = applications.distinct()
    return rows.groupBy("candidate_id").agg(
        F.count_if(F.coalesce(a, F.lit(False))).alias("attempted"),
        F.count_if(F.coalesce(a & r, F.lit(False))).alias("submitted"),
        F.count_if(F.coalesce(~a, F.lit(False))).alias("skipped"),
        F.count_if(F.coalesce(a & ~F.coalesce(r, F.lit(False)), F.lit(False))).alias("failed"))


def recent_application_ids(applications: DataFrame, as_of: dt.datetime,
                           hours: int = rules.APPLICATION_BLOCK_HOURS) -> DataFrame:
    """Job ids attempted strictly after ``as_of`` minus ``hours``; repeats kept."""
    return applications.filter(F.col("timestamp") > _ts(as_of - dt.timedelta(hours=hours))).select("job_id")


def title_parts(page_title):
    """(job, company) of a browser title 'Job | Company | Board', count prefix removed."""
    parts = F.split(page_title, r" \| ")
    job = F.nullif(F.regexp_extract(F.get(parts, 0), _TITLE_PART, 1), F.lit(""))
    company = F.nullif(F.regexp_extract(F.get(parts, 1), _TITLE_PART, 1), F.lit(""))
    return job, company


def split_page_titles(applications: DataFrame) -> DataFrame:
    job, company = title_parts(F.col("page_title"))
    return applications.select("timestamp", "job_id", "page_title", job.alias("job"), company.alias("company"))


def application_log_rows(applications: DataFrame) -> DataFrame:
    """Rows of the application log: the attempt with job and company parsed."""
    job, company = title_parts(F.col("page_title"))
    return applications.select("timestamp", "job_id", job.alias("job"), company.alias("company"),
                               "attempted", "result", "candidate_id", "proxy_used")


def latest_answers(writes: DataFrame) -> DataFrame:
    """One answer per question: latest ``timestamp`` wins, ties to the larger answer.

    A partial ``max_by`` aggregate: a question written a billion times is
    combined on the map side.
    """
    order = F.struct(F.col("timestamp"), F.col("answer"))
    return writes.groupBy("question").agg(F.max_by("answer", order).alias("answer"))


def lookup_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Stored answer per asked question by exact match; null on a miss."""
    return questions.join(broadcast_if_small(answers), "question", "left").select("question", "answer")
