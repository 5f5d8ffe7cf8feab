"""Persons behind feed records against a plain search through the records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsift.operators.identities import candidate_identities, smallest_linked
from jobsift.sources.feed import read_candidate_feed
from jobsift.tables import Tables


def values_of(record):
    ids, emails = set(), set()
    nested = record.get("candidate")
    for r in (record, nested if isinstance(nested, dict) else {}):
        ids |= {str(r[k]) for k in ("candidate_id", "id")
                if isinstance(r.get(k), (str, int)) and not isinstance(r.get(k), bool) and r[k] != ""}
        emails |= {r[k].strip().lower() for k in ("email", "board_username") if isinstance(r.get(k), str) and "@" in r[k]}
    return ids, emails


def persons(records):
    groups = []
    for ids, emails in map(values_of, records):
        if ids or emails:
            new = [ids, emails, 1]
            for g in [g for g in groups if (g[0] | g[1]) & (ids | emails)]:
                groups.remove(g)
                new = [new[0] | g[0], new[1] | g[1], new[2] + g[2]]
            groups.append(new)
    return sorted((min(i or e), sorted(i), sorted(e), n) for i, e, n in groups)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_persons_of_the_feed(spark, request, folder):
    records = read_candidate_feed(Tables(spark, request.getfixturevalue(folder)).candidate_feed)
    want = persons([r for r in (json.loads(j.j) for j in records.select(F.to_json("record").alias("j")).collect()) if isinstance(r, dict)])
    assert want and sorted(map(tuple, candidate_identities(records).collect())) == want


def test_made_up_records_with_odd_ids(spark):
    # Made up for the test: chains, ids of other types, and an address used as an id.
    made = [{"id": 1, "email": " A@x.example"}, {"id": "2", "candidate": {"board_username": "a@X.example"}}, {"candidate_id": "2", "id": 3},
            {"id": None, "email": "b@x.example"}, {"id": True, "email": "nobody"}, {"id": [], "candidate": "4"}, {"id": "b@x.example"},
            {"id": "", "email": "c@x.example"}, {"id": "3"}, {"id": " 3"}]
    rows = spark.createDataFrame([(json.dumps(r),) for r in made], "j string").select(F.parse_json("j").alias("record"))
    assert sorted(map(tuple, candidate_identities(rows).collect())) == persons(made)
    assert candidate_identities(rows.limit(0)).count() == 0


def test_long_chain_ends_at_its_smallest_node(spark):
    links = spark.range(300).select(F.format_string("%04d", F.col("id") * 8 % 301).alias("a"),
                                    F.format_string("%04d", (F.col("id") + 1) * 8 % 301).alias("b"))
    got = smallest_linked(links).collect()
    assert len(got) == 300 and {r.root for r in got} == {"0000"}
