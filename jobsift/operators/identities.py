"""Persons behind the candidate feed: records that share an id or an address, also through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.text import strip_ws
from jobsift.operators.candidates import field
from jobsift.sinks.tables import write_snapshot


def _values(records: DataFrame) -> DataFrame:
    """One row per record with its distinct ``ids`` and ``emails``; nulls, empty texts and other types are left out."""
    def texts(keys, numbers):
        found = []
        for path in [f"$.{k}" for k in keys] + [f"$.candidate.{k}" for k in keys]:
            v = field(F.col("record"), path)
            kind = F.schema_of_variant(v)
            fits = kind == "STRING"
            if numbers:
                fits = fits | kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
            found.append(F.when(fits, F.try_variant_get(v, "$", "string")))
        return F.array_distinct(F.array_compact(F.array(*found)))

    emails = F.transform(texts(["email", "board_username"], False), lambda e: F.lower(strip_ws(e)))
    return records.select(F.filter(texts(["candidate_id", "id"], True), lambda i: i != "").alias("ids"),
                          F.array_distinct(F.filter(emails, lambda e: e.contains("@"))).alias("emails"))


def smallest_linked(links: DataFrame) -> DataFrame:
    """Per ``node`` of the undirected ``links`` (a, b) the smallest node that it is connected to, as ``root``.

    Links are bent towards smaller nodes in turns: first those to larger
    neighbours, then those to smaller ones.  The number of turns grows with
    the logarithm of the longest chain.  A node's neighbours are only ever
    aggregated, never gathered, so a value shared by many records is no
    burden to one task.
    """
    links = write_snapshot(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = write_snapshot(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        bent = links.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = write_snapshot(bent.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def candidate_identities(records: DataFrame) -> DataFrame:
    """One row per person: ``person_id``, its ``ids`` and ``emails`` in order, and its number of ``records``.

    ``person_id`` is the smallest id, or the smallest address of a person
    without id.  Records with neither are left out.
    """
    values = write_snapshot(_values(records).withColumn("node", F.get(F.concat("ids", "emails"), 0))
                            .filter(F.col("node").isNotNull()), "identity_values")
    links = values.select(F.col("node").alias("a"), F.explode(F.concat("ids", "emails")).alias("b"))
    roots = smallest_linked(links)

    def by_root(rows: DataFrame) -> DataFrame:
        return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    count = by_root(values.groupBy("node").agg(F.count(F.lit(1)).alias("n"))).groupBy("root").agg(F.sum("n").alias("records"))
    named = (values.select(F.explode("ids").alias("node"), F.lit(True).alias("is_id"))
             .unionByName(values.select(F.explode("emails").alias("node"), F.lit(False).alias("is_id"))).distinct())
    persons = by_root(named).groupBy("root").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_id"), F.col("node")))).alias("ids"),
        F.sort_array(F.collect_list(F.when(~F.col("is_id"), F.col("node")))).alias("emails"))
    return persons.join(count, "root").select(F.coalesce(F.get("ids", 0), F.get("emails", 0)).alias("person_id"), "ids", "emails", "records")
