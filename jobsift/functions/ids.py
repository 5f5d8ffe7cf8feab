"""Job identity: the id attribute of a card, else the first link that names one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift import rules


def _nonempty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def id_from_href(href: Column) -> Column:
    """Digits of one href: ``/view/<d>``, ``currentJobId=<d>``, then ``-<d>`` ending the path."""
    before_query = F.substring_index(href, "?", 1)
    return F.coalesce(
        _nonempty(F.regexp_extract(href, r"/view/([0-9]+)", 1)),
        _nonempty(F.regexp_extract(href, r"currentJobId=([0-9]+)", 1)),
        _nonempty(F.regexp_extract(before_query, r"-([0-9]+)$", 1)),
    )


def job_id(data_job_id: Column, hrefs: Column) -> Column:
    """The card's job id, or null when neither the attribute nor a link names one.

    An all-digit attribute wins; otherwise the first href with any match
    gives the id, so an earlier href beats a better pattern.
    """
    from_links = F.get(F.filter(F.transform(hrefs, id_from_href), lambda x: x.isNotNull()), 0)
    return F.when(data_job_id.rlike(r"^[0-9]+$"), data_job_id).otherwise(from_links)


def listing_url(job: Column) -> Column:
    return F.concat(F.lit(rules.LISTING_URL_PREFIX), job)
