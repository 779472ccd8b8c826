"""Groups of near-duplicate texts: a self-join on the Jaccard similarity of word shingles.

The join is complete: any two texts at or above the similarity end up in one
component.  It works on distinct shingle sets, so exact copies cost nothing more.

1.  Two similar sets differ in few shingles.  Each set is cut into so many parts
    by shingle hash that two similar sets must agree in a whole part; the hashes
    of the parts are the set's signatures, and only sets that share one can link.
2.  Each set is compared with the best connected of those it shares a signature
    with, which partitions similar sets into groups.
3.  A matrix of tokens by groups holds the union of each group's shingles.  A set
    that shares a signature with another group is held against that union, first
    with shingles folded into a few hundred bits, then in full; only groups that
    could contain a similar set are opened, and their members compared one by one.

Groups are stored in blocks of bounded size.  Nothing emits all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.llm.batches import blocks
from threadmill.llm.components import components
from threadmill.llm.shingles import mixed, shingle_hashes, word_hashes
from threadmill.llm.staging import keeping_last, read_documents, staged

CLASS_RATIO = 1.15
BLOCK_SETS = 256
SIZE_BANDS = 40  # sets in a block differ by a fortieth in size, so that the least size bounds the overlap well
FOLDED_LONGS = 8  # a folded set has 64 bits in each


class SizeClasses:
    """Classes of set sizes, each with the number of parts that two similar sets of that class need.

    Sets of the class have at most ``high`` shingles, so two with the wanted
    similarity differ in a bounded number.  With one part more than that, they
    agree in a part; with ``spare`` parts more still, they agree in one that has
    shingles, unless a set has more than ``spare`` parts without any.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.low, self.parts, self.spare = [], [], []
        low = 1
        while low < 1 << 40:
            high = max(low, int(low * CLASS_RATIO))
            differ = (100 - percent) * 2 * high // (100 + percent)
            spare = 0
            for _ in range(3):
                parts = differ + 1 + spare
                empty = parts * math.exp(-percent * low / 100 / parts)
                spare = math.ceil(empty + 4 * math.sqrt(empty))
            self.low.append(low)
            self.spare.append(spare)
            self.parts.append(differ + 1 + spare if differ else 0)  # sets that may not differ are equal
            low = high + 1

    def signatures(self, items: np.ndarray) -> list[np.ndarray]:
        """Signatures of a sorted set: for its own class and those of larger sets similar to it."""
        out, n = [], len(items)
        sums = np.append(np.uint64(0), np.cumsum(mixed(items), dtype=np.uint64))
        own = int(np.searchsorted(self.low, n, "right")) - 1
        for c in range(own, int(np.searchsorted(self.low, 100 * n // self.percent, "right"))):
            parts = self.parts[c]
            if not parts:
                continue
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            cuts = np.concatenate([[0], np.searchsorted(items, edges), [n]])
            label = mixed(np.arange(parts, dtype=np.uint64) + np.uint64(c << 32))
            found = mixed(sums[cuts[1:]] - sums[cuts[:-1]] + label)
            full = cuts[1:] > cuts[:-1]
            out.append(found[full] if parts - full.sum() <= self.spare[c] else found)
        return out


def _sets(block: pa.RecordBatch, text: str, words: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text of a block."""
    hashes, bounds = word_hashes(block.column(text))
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingle_hashes(hashes[start:end], words))


def _name(items: np.ndarray) -> int:
    """A 64-bit name for a shingle set."""
    return int(mixed(np.array([mixed(items + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(items))]))
               .view(np.int64)[0])


def _folded(items: np.ndarray) -> np.ndarray:
    """The set with its shingles folded into a fixed number of bits, as longs."""
    bits = np.zeros(64 * FOLDED_LONGS, bool)
    bits[items % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def _missing(folded: str, union: str) -> Column:
    """Bits of a folded set that a folded union lacks: at most the shingles that the union lacks."""
    return sum((F.bit_count(F.get(folded, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(union, F.lit(i)))))
                for i in range(FOLDED_LONGS)), F.lit(0))


def _per_block(rows: Callable[[pa.RecordBatch], pa.RecordBatch], text: str):
    return lambda batches: map(rows, blocks(batches, text))


def similar(a: str, b: str, percent: int) -> Column:
    """True if two arrays of distinct items reach the similarity."""
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose folded sets show that they are not similar."""
    def few_missing(x: str, y: str) -> Column:
        return (100 + percent) * _missing(f"folded_{x}", f"folded_{y}") <= 100 * F.col(f"n_{x}") - percent * F.col(f"n_{y}")

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(
            F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("folded").alias(f"folded_{side}")), side)
    return pairs.where(few_missing("a", "b") & few_missing("b", "a")).select("a", "b")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    left = sets.select(F.col("set").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("set").alias("b"), F.col("items").alias("items_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("items_a", "items_b", percent)).select("a", "b")


@keeping_last
def similar_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """id_col, the columns keep, n_shingles and component_id for every row of docs.

    Words are split at ASCII white space, with A-Z as a-z.  A text with fewer
    words than a shingle is one shingle; a text without words, or null, has none
    and is its own component.  component_id is the smallest id of the component;
    rows that repeat an id are told apart by their text, and a component in which
    every id is null has a null component_id.
    """
    classes = SizeClasses(percent)
    kept = [id_col, *keep]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def named(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(_sets(block, text, words))
        return pa.RecordBatch.from_arrays(
            [*(block.column(c) for c in kept), pa.array(map(len, sets), pa.int64()),
             pa.array([_name(s) if len(s) else None for s in sets], pa.int64())],
            names=[*kept, "n_shingles", "set"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task need not be sent again
        for block in blocks(batches, text):
            seen = seen if len(seen) < 500_000 else set()
            names, signatures = [], []
            for items in _sets(block, text, words):
                if len(items) and (name := _name(items)) not in seen:
                    seen.add(name)
                    found = classes.signatures(items)
                    signatures += found
                    names += [(name, sum(map(len, found)))]
            names = np.array(names, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*signatures, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(names[:, 0], names[:, 1]))], names=["signature", "set"])

    def listed(block: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(_sets(block, text, words))
        ends = np.cumsum([0, *map(len, sets)])
        items = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array([_name(s) if len(s) else None for s in sets], pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items),
             pa.array(map(_folded, sets), pa.list_(pa.int64()))], names=["set", "items", "folded"])

    marks = staged(docs.select(*kept, text).mapInArrow(
        _per_block(named, text), f"{kinds}, n_shingles long, `set` long"), "shingle_sets")
    by_signature = Window.partitionBy("signature")
    met = staged(docs.select(text).mapInArrow(signed, "signature long, `set` long").select(
        "signature", "set", F.min("set").over(by_signature).alias("least"),
        F.max("set").over(by_signature).alias("most")).where("least <> most").select(
        "signature", "set").distinct(), "shared_signatures")

    # the shingles of the sets that share a signature, each from one of its documents
    weights = met.groupBy("set").agg(F.count(F.lit(1)).alias("weight"))
    carriers = marks.join(weights, "set", "left_semi").groupBy("set").agg(F.min(id_col).alias("_id"))
    # such keys are written first: if they are few, the planner then leaves texts and whole sets where they are
    carriers = staged(carriers.select("_id").distinct(), "set_carriers")
    carried = docs.select(id_col, text).join(carriers, F.col(id_col).eqNullSafe(F.col("_id")))
    sets = staged(carried.select(text).mapInArrow(_per_block(listed, text), "`set` long, items array<long>, folded array<long>").where(
        "set is not null").dropDuplicates(["set"]).withColumn("n", F.size("items")), "shingles")

    # groups: similar sets around the best connected set of each signature
    weighed = met.join(weights, "set")
    centres = weighed.groupBy("signature").agg(F.max(F.struct("weight", "set")).alias("centre"))
    pairs = met.join(centres, "signature").groupBy("set").agg(F.max("centre").alias("centre")).select(
        F.col("set").alias("a"), F.col("centre.set").alias("b")).where("a <> b")
    # whole sets are large to shuffle, so only pairs that may be similar meet by them
    pairs = staged(_may_link(pairs, sets, percent), "centre_pairs")
    near = components(_links(pairs, sets, percent))
    groups = weights.select("set").join(near.withColumnRenamed("node", "set"), "set", "left").select(
        "set", F.coalesce("root", "set").alias("group"))
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    band = F.floor(F.log("n") * SIZE_BANDS)
    groups = staged(groups.join(sizes, "group").join(sets.select("set", "n", "folded"), "set").select(
        "set", "group", "n", "folded", F.xxhash64(band, F.pmod(F.xxhash64("set"), "blocks")).alias("block")), "groups")

    # the matrix: sets that share a signature with another group, against that group's union
    contested = met.join(groups.select("set", "group"), "set").groupBy("signature").agg(
        F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("signature")
    entries = met.join(contested, "signature", "left_semi").join(groups, "set")
    columns = entries.groupBy("signature", F.col("group").alias("other"), F.col("block").alias("part")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"),
        F.array(*[F.bit_or(F.get("folded", F.lit(i))) for i in range(FOLDED_LONGS)]).alias("union"))
    may_hold = (100 * F.col("most") >= percent * F.col("n")) & (
        (100 + percent) * _missing("folded", "union") <= 100 * F.col("n") - percent * F.col("least"))
    asked = staged(entries.join(columns, "signature").where((F.col("other") < F.col("group")) & may_hold).select(
        "set", F.col("other").alias("group"), F.col("part").alias("block")).distinct(), "set_group_pairs")
    held = staged(groups.select("set", "group", "block").join(
        asked.select("group", "block").distinct(), ["group", "block"]), "asked_groups")
    unions = held.join(sets, "set").groupBy(
        "group", "block").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("tokens"),
                              F.min("n").alias("least"))
    # written first, as the next joins shuffle the sets again
    opened = staged(asked.join(sets, "set").join(unions, ["group", "block"]).where(
        (100 + percent) * F.size(F.array_intersect("items", "tokens")) >= percent * (F.col("n") + F.col("least"))).select(
        F.col("set").alias("a"), "group", "block"), "opened_groups")
    members = held.select(F.col("set").alias("b"), "group", "block")
    pairs = staged(_may_link(opened.join(members, ["group", "block"]).select("a", "b"), sets, percent), "group_pairs")
    across = _links(pairs, sets, percent)

    roots = components(near.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(across))
    placed = staged(marks.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "root", F.coalesce("root", "set")), "placed_sets")
    first = placed.where("root is not null").groupBy("root").agg(F.min(id_col).alias("component_id"))
    return placed.join(first, "root", "left").select(
        *kept, "n_shingles", F.when(F.col("root").isNull(), F.col(id_col)).otherwise(
            F.col("component_id")).alias("component_id"))


def near_duplicate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_components(read_documents(spark, data_dir, "doc_id", "text"), words=3, percent=90)
