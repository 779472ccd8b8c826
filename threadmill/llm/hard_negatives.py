"""Hard negatives: rows of other labels that score just below an anchor's positives.

A positive allows the negatives whose scores lie in a window below its own.  The
windows of an anchor overlap, so they are not searched one by one: their upper
limits split all scores into disjoint slots, each of which keeps its k best
rows.  A window's best are then found among its own slot and the lower ones, by
merging the slots from the lowest up.

Anchors and rows are dealt into blocks, and every block of anchors meets every
block of rows in a task of its own, which sends on only k rows per anchor and slot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.llm.staging import staged

ANCHOR_BLOCK = 4_096
ROW_BLOCK = 16_384
CELLS = 4_000_000  # scores held at a time
LARGEST = 2.0 ** 22  # of a scaled component
EXACT = 2.0 ** 53


def usable_rows(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """vec_id, label, vector and is_anchor of the rows that can take part, each vec_id once.

    Components are scaled and rounded down to whole numbers.  Rows take no part
    if their vec_id, label or vector is null, if a component is null, not finite or
    so large (LARGEST) that scores would not fit 64 bits, or if their vector has
    another length than most.  Of rows that repeat a vec_id,
    the one with the smallest label, then vector, counts.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale > LARGEST)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        "vec_id is not null and label is not null and vector is not null").where(~F.exists("vector", bad))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).head()
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    return rows.where(F.size("vector") == (common.n if common else 0)).groupBy("vec_id").agg(
        F.min(F.struct("label", whole.alias("vector"), "is_anchor")).alias("row")).select("vec_id", "row.*")


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact while they fit 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T if largest < EXACT else a.astype(np.int64) @ b.T.astype(np.int64)).astype(np.int64)


def _best(group: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each group, highest first; of equal ones, the first."""
    order = np.lexsort((-score, group))
    sizes = np.unique(group, return_counts=True)[1]
    return order[np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < k]


def _percent(score: Column, percent: int) -> Column:
    """That share of a whole number, rounded down."""
    whole = score * percent
    return F.call_function("div", whole - F.pmod(whole, F.lit(100)), F.lit(100))


def _merged_upwards(found: str, slots: int, k: int) -> Column:
    """For each slot, the k first of its own entries and those of all lower slots."""
    entries = "array<struct<minus:bigint,vec_id:bigint,slot:bigint>>"

    def merge(done: Column, slot: Column) -> Column:
        lower = F.coalesce(F.get(done, F.size(done) - 1), F.array().cast(entries))
        own = F.filter(found, lambda x: x["slot"] == slot)
        return F.concat(done, F.array(F.slice(F.array_sort(F.concat(lower, own)), 1, k)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), F.array().cast(f"array<{entries}>"), merge)


def _blocked(anchors: DataFrame, rows: DataFrame, found: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
             schema: str) -> DataFrame:
    """found(anchors, rows) for every pair of a block of anchors and one of rows."""
    asked, n = anchors.count(), rows.count()
    wide, long = -(-asked // ANCHOR_BLOCK), -(-n // ROW_BLOCK)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int")
    # anchors are rows too, so their columns need names of their own for the planner
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], dealt(wide).alias("across")).select("*", every(long).alias("down"))
    right = rows.select("*", dealt(long).alias("down")).select("*", every(wide).alias("across"))
    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInPandas(found, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """The k best negatives for each anchor and each of its positives.

    vectors has vec_id, label and embedding; other columns are not read.  See
    usable_rows for the rows that take part.  A row's score is the inner product
    of its scaled vector with the anchor's; ties go to the smaller vec_id.  The
    positives of an anchor are the best other rows of its label.  Negatives have
    another label and between low and high percent of the positive's score.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; a positive without negatives has no row.
    """
    rows = staged(usable_rows(vectors, is_anchor, scale), "usable_vectors")
    anchors = rows.where("is_anchor").select("vec_id", "label", "vector")
    rows = rows.select("vec_id", "label", "vector")

    def near(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best rows of each anchor's label."""
        out = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})]
        rows = rows.sort_values("vec_id")
        by_label = dict(list(rows.groupby("label")))
        for label, asked in anchors.groupby("label"):
            if label not in by_label:
                continue
            own = by_label[label]
            x, ids, names = np.stack(own["vector"]), own["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            step = max(1, CELLS // len(own))
            for at in range(0, len(asked), step):
                found = scores(np.stack(asked["vector"].iloc[at:at + step]), x)
                who, which = np.nonzero(ids[None, :] != names[at:at + step, None])
                best = _best(who, found[who, which], positives)
                out.append(pd.DataFrame({"anchor_id": names[at + who[best]], "vec_id": ids[which[best]],
                                         "score": found[who[best], which[best]]}))
        return pd.concat(out).astype("int64")

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    placed = staged(_blocked(anchors, rows, near, "anchor_id long, vec_id long, score long").withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= positives), "positives")
    # scores are whole numbers, so a window's limits are too
    limits = placed.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set(_percent(F.col("score"), high))).alias("tops"),
        F.min(-_percent(-F.col("score"), low)).alias("least"))

    def slotted(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The best rows of other labels in each slot of an anchor's scores."""
        out = [pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})]
        if len(anchors) and len(rows):
            rows = rows.sort_values("vec_id")
            x, ids, labels = np.stack(rows["vector"]), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            step = max(1, CELLS // len(rows))
            for at in range(0, len(anchors), step):
                some = anchors.iloc[at:at + step]
                found = scores(np.stack(some["vector"]), x)
                tops = np.full((len(some), positives), np.iinfo(np.int64).max)  # in ascending order
                for i, t in enumerate(some["tops"]):
                    tops[i, :len(t)] = t
                highest = np.array([t[-1] for t in some["tops"]])
                who, which = np.nonzero((found >= some["least"].to_numpy()[:, None]) & (found <= highest[:, None])
                                        & (labels[None, :] != some["label"].to_numpy()[:, None]))
                score = found[who, which]
                slot = (score[:, None] > tops[who]).sum(axis=1)
                best = _best(who * positives + slot, score, k)
                out.append(pd.DataFrame({"anchor_id": some["vec_id"].to_numpy()[who[best]], "slot": slot[best],
                                         "vec_id": ids[which[best]], "score": score[best]}))
        return pd.concat(out).astype("int64")

    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    slots = _blocked(anchors.join(limits, "vec_id"), rows, slotted,
                     "anchor_id long, slot long, vec_id long, score long").withColumn(
        "place", F.row_number().over(in_slot)).where(F.col("place") <= k)
    by_anchor = slots.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "vec_id", "slot")).alias("found")).join(limits, "vec_id").select(
        F.col("vec_id").alias("anchor_id"), "tops", _merged_upwards("found", positives, k).alias("best"))

    windows = placed.join(by_anchor, "anchor_id").withColumn(
        "slot", F.array_position("tops", _percent(F.col("score"), high)).cast("int") - 1)
    allowed = F.filter(F.get("best", F.col("slot")), lambda x: -x["minus"] >= -_percent(-F.col("score"), low))
    return windows.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          F.posexplode(allowed).alias("rank", "found")).select(
        "anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("found.vec_id").alias("negative_id"),
        "positive_score", (-F.col("found.minus")).alias("negative_score"))

