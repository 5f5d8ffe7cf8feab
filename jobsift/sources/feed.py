"""Saved candidate API responses to one row per record, kept semi-structured.

Bodies are parsed with ``try_parse_json`` into ``VARIANT``: keys, nesting,
numbers and nulls stay as they were, and an absent key stays absent (a
struct schema could not tell the two apart).  Rejected responses are counted
by reason through an ``Observation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _reason():
    status_ok = F.col("status_code") == 200
    type_ok = F.coalesce(F.lower(F.col("content_type")).contains("application/json"), F.lit(False))
    parsed = F.try_parse_json(F.col("body"))
    return (F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("status"))
            .when(~type_ok, F.lit("content_type"))
            .when(parsed.isNull(), F.lit("parse"))
            .when(F.col("_records").isNull(), F.lit("shape")))


def _records():
    """The records of a body: the elements of an array, or of the ``data`` array of an object."""
    v = F.try_parse_json(F.col("body"))
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.try_variant_get(v, "$.data", "array<variant>"))


def rejected_responses(feed: DataFrame) -> DataFrame:
    """Responses that give no records because of their ``reason``: status, content_type, parse or shape."""
    return (feed.withColumn("_records", _records()).select("response_id", _reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def read_candidate_feed(feed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per record of each accepted response: response_id, position, fetched_at, record.

    A response counts when its status is 200, its content type is JSON and
    its body parses; an object body gives the elements of its ``data`` array,
    an array body its own elements, anything else nothing.
    """
    ok = (F.coalesce(F.col("status_code") == 200, F.lit(False))
          & F.coalesce(F.lower(F.col("content_type")).contains("application/json"), F.lit(False)))
    rows = feed.select("response_id", "fetched_at", "status_code", "content_type", "body",
                       F.when(ok, _records()).alias("_records"))
    if observation is not None:
        reason = _reason()
        rows = rows.observe(observation, *[
            F.count_if(F.coalesce(reason == F.lit(r), F.lit(False))).alias(f"rejected_{r}")
            for r in ("status", "content_type", "parse", "shape")])
    return rows.select("response_id", "fetched_at",
                       F.posexplode("_records").alias("position", "record")).select(
        "response_id", F.col("position").cast("int"), "fetched_at", "record")
