"""Card-level jobs: identity, lines, fields, flags, filters, first sightings.

All are narrow (per-row) except :func:`first_seen`, which groups by its keys
with a partial (map-side) aggregate so a hot job id never lands whole in one
task before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift import rules
from jobsift.functions import ids, text as tx

CARD_KEY = ["run_id", "seq"]


def distinct_cards(cards: DataFrame) -> DataFrame:
    """One row per card: rows equal in (run_id, seq) are copies."""
    return cards.dropDuplicates(CARD_KEY)


def with_job_id(cards: DataFrame) -> DataFrame:
    """Add ``job_id``: the id attribute if all digits, else the first link's id."""
    return cards.withColumn("job_id", ids.job_id(F.col("data_job_id"), F.col("hrefs")))


def with_clean_lines(cards: DataFrame) -> DataFrame:
    """Add ``lines``: trimmed, non-blank, non-badge lines of the card text."""
    return cards.withColumn("lines", tx.clean_lines(F.col("text")))


def _first_line(col: Column) -> Column:
    return tx.strip_ws(F.get(F.split(col, "\n"), 0))


def _finish(col: Column) -> Column:
    return F.lower(tx.strip_ws(F.replace(col, F.lit("\n"), F.lit(" "))))


def card_fields(text: Column, company_text: Column, location_text: Column,
                search_location: Column) -> tuple[Column, Column, Column]:
    """(title, company, location) from selector values and clean line positions."""
    return fields_of_lines(tx.clean_lines(text), company_text, location_text, search_location)


def fields_of_lines(lines: Column, company_text: Column, location_text: Column,
                    search_location: Column) -> tuple[Column, Column, Column]:
    """:func:`card_fields` from the clean lines of the text, which are read several times."""
    title = F.coalesce(F.get(lines, 0), F.lit("Unknown"))
    picked = _first_line(company_text)
    company = F.when(company_text.isNull() | (picked == F.lit("Unknown")),
                     F.coalesce(F.get(lines, 1), F.lit("Unknown"))).otherwise(picked)
    loc0 = F.when(location_text.isNotNull(), _first_line(location_text)).otherwise(search_location)
    line2 = F.get(lines, 2)
    line2_ok = line2.isNotNull() & ~line2.contains("ago") & ~line2.contains("Apply")
    replace = (F.coalesce(loc0 == search_location, F.lit(False)) | (loc0 == F.lit("Unknown"))) & line2_ok
    location = F.when(F.coalesce(replace, F.lit(False)), line2).otherwise(loc0)
    return _finish(title), _finish(company), _finish(location)


def parse_card_fields(cards: DataFrame) -> DataFrame:
    """Add lower-cased ``title``, ``company`` and ``location`` to each card."""
    title, company, location = card_fields(F.col("text"), F.col("company_text"),
                                           F.col("location_text"), F.col("search_location"))
    return cards.withColumns({"title": title, "company": company, "location": location})


def flag_easy_apply(cards: DataFrame) -> DataFrame:
    return cards.withColumn("is_easy_apply", tx.is_easy_apply(F.col("text")))


def title_patterns(profiles: DataFrame) -> DataFrame:
    """Per candidate, one compiled-once whole-word regex of its title filters."""
    return profiles.select("candidate_id",
                           tx.whole_word_pattern(F.col("title_filters")).alias("title_pattern"))


def filter_titles(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep cards whose text has a title filter of their candidate as a whole word."""
    from jobsift.tables import broadcast_if_small
    pats = broadcast_if_small(title_patterns(profiles))
    return (cards.join(pats, "candidate_id", "left")
            .filter(tx.matches_title_filters(F.col("text"), F.col("title_pattern")))
            .drop("title_pattern"))


def filter_blocklist(cards: DataFrame, words=None) -> DataFrame:
    words = rules.DEFAULT_BLOCKLIST if words is None else words
    return cards.filter(~tx.hits_blocklist(F.col("text"), words))


def filter_unapplied(cards: DataFrame, words=None) -> DataFrame:
    words = rules.DEFAULT_BLOCKLIST if words is None else words
    return cards.filter(~tx.already_applied_or_listed(F.col("text"), words))


def first_seen(cards: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Earliest sighting (smallest ``order``) per ``keys``, all columns kept.

    ``min_by`` over a struct is a declarative aggregate, so Spark combines on
    the map side before the shuffle: a key seen a billion times leaves each
    map task as one row.
    """
    rest = [c for c in cards.columns if c not in keys]
    return (cards.groupBy(*keys)
            .agg(F.min_by(F.struct(*rest), F.col(order)).alias("_first"))
            .select(*keys, "_first.*"))
