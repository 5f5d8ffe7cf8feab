"""Ranking sets by what each adds to those ranked before it."""

from __future__ import annotations

import heapq
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import cut_lineage, expose_package
from jobsift.tables import broadcast_if_small

AT_ONCE = 1000  # sets of an owner that are compared in one pass


def _take_in_turn(rows):
    """The sets of one owner that come next, with what each adds.

    Every row has the number ``n`` of items that exactly the sets ``places``
    share.  With ``more`` sets waiting, it ends where one of those could be next.
    """
    import pandas as pd

    shared, more = list(zip(rows["places"], rows["n"])), bool(rows["more"].iloc[0])
    gains, held = defaultdict(int), defaultdict(list)
    for i, (places, n) in enumerate(shared):
        for place in places:
            gains[place] += n
            held[place].append(i)
    left = [(-gain, place) for place, gain in gains.items()]
    last = max(left)
    heapq.heapify(left)
    taken = []
    while left:
        less, place = heapq.heappop(left)
        if -less != gains[place]:
            if gains[place]:
                heapq.heappush(left, (-gains[place], place))
            continue
        if more and (less, place) > last:
            break
        taken.append((rows.iloc[0, 0], place, -less))
        for i in held[place]:
            places, n = shared[i]
            for other in places:
                gains[other] -= n
            shared[i] = ((), 0)
    return pd.DataFrame(taken, columns=[rows.columns[0], "place", "new_items"])


def rank_by_new_items(found: DataFrame, owner: str, set_key: list[str], item: str) -> DataFrame:
    """One row for each set of an owner: ``rank``, ``items`` (their number) and ``new_items``.

    ``found`` has ``owner``, the columns of ``set_key``, which name a set of
    that owner, and ``item``; repeated rows count once.  The set with the most
    items comes first, then always the one with the most items that no set
    before it has; ties go to the smaller ``set_key``.  Sets that would add
    nothing have no rank and 0 new items.

    Items found by the same sets are counted first and then treated as one.
    Each pass then takes up to :data:`AT_ONCE` sets of every owner, those with
    the most new items: what the others would add can only shrink, so the order
    of these is final down to the least of them.  A task gets only the numbers
    of items that they share, never an owner's items.
    """
    expose_package(found.sparkSession)
    found = cut_lineage(found.select(owner, *set_key, item).distinct())
    sets = cut_lineage(found.groupBy(owner, *set_key).agg(F.count(F.lit(1)).alias("items"))
                       .withColumn("place", F.row_number().over(Window.partitionBy(owner).orderBy(*set_key))))
    alike = (found.join(broadcast_if_small(sets.drop("items")), [owner, *set_key])
             .groupBy(owner, item).agg(F.sort_array(F.collect_set("place")).alias("places"))
             .groupBy(owner, "places").agg(F.count(F.lit(1)).alias("n")))
    left = cut_lineage(alike.withColumn("group", F.monotonically_increasing_id())
                       .select(owner, "group", "n", F.explode("places").alias("place")))
    by_gain = Window.partitionBy(owner).orderBy(F.desc("gain"), "place")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.select(owner, "place").schema) + ", new_items bigint"
    ranked = []
    while not ranked or left.limit(1).count():
        best = (left.groupBy(owner, "place").agg(F.sum("n").alias("gain"))
                .withColumn("turn", F.row_number().over(by_gain)).filter(F.col("turn") <= AT_ONCE + 1)
                .withColumn("more", F.max("turn").over(Window.partitionBy(owner)) > AT_ONCE)
                .filter(F.col("turn") <= AT_ONCE).select(owner, "place", "more"))
        shared = (left.join(best, [owner, "place"])
                  .groupBy(owner, "more", "group", "n").agg(F.sort_array(F.collect_list("place")).alias("places"))
                  .groupBy(owner, "more", "places").agg(F.sum("n").alias("n")))
        taken = cut_lineage(shared.select(owner, "places", "n", "more").groupBy(owner).applyInPandas(_take_in_turn, kinds))
        ranked.append(taken)
        gone = left.join(broadcast_if_small(taken), [owner, "place"], "left_semi").select("group").distinct()
        left = cut_lineage(left.join(gone, "group", "left_anti").select(*left.columns))
    turn = F.row_number().over(Window.partitionBy(owner).orderBy(F.desc_nulls_last("new_items"), "place"))
    return (sets.join(reduce(DataFrame.unionByName, ranked), [owner, "place"], "left")
            .withColumn("rank", F.when(F.col("new_items").isNotNull(), turn))
            .select(owner, *set_key, "rank", "items", F.coalesce("new_items", F.lit(0)).alias("new_items")))
