"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each in the open sequence
with the least room that still holds it.  When none does, a new sequence is
opened in the length that costs least per token it can be filled with, given
the pieces that are left.  At the end every sequence is cut down to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.staging import read_documents

LENGTHS = (1024, 2048, 4096, 8192)
SEQUENCE_COST = 64
BATCH_PIECES = 50_000


class Sizes:
    """A multiset of small positive integers with fast search for the next larger or smaller one."""

    def __init__(self):
        self.bits = 0

    def add(self, n: int) -> None:
        self.bits |= 1 << n

    def remove(self, n: int) -> None:
        self.bits &= ~(1 << n)

    def at_least(self, n: int) -> int:
        """The smallest member of n or more, or -1."""
        above = self.bits >> n
        return n + (above & -above).bit_length() - 1 if above else -1

    def at_most(self, n: int) -> int:
        """The largest member of n or less, or -1."""
        return (self.bits & ((2 << n) - 1)).bit_length() - 1


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, sequence_cost: int = SEQUENCE_COST
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and the length of each sequence.

    A sequence of length n costs n + sequence_cost.  No piece may be longer than
    the longest permitted length.
    """
    lengths = tuple(sorted(lengths))
    left = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()  # pieces not yet placed, by size
    waiting = Sizes()
    for n in np.unique(sizes).tolist():
        waiting.add(n)
    room = Sizes()
    open_by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    used: list[int] = []
    capacity: list[int] = []
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)

    def filled(length: int, first: int) -> int:
        """Tokens in a sequence that begins with a piece of the given size and takes the largest that fit."""
        total, taken = first, {first: 1}
        while (n := waiting.at_most(length - total) if total < length else -1) > 0:
            times = min(left[n] - taken.get(n, 0), (length - total) // n)
            if times <= 0:  # all pieces of that size are in already: try the next smaller
                n = waiting.at_most(n - 1)
                times = min(left[n] - taken.get(n, 0), (length - total) // n) if n > 0 else 0
                if times <= 0:
                    break
            taken[n] = taken.get(n, 0) + times
            total += n * times
        return total

    for piece in np.argsort(-sizes, kind="stable").tolist():
        n = int(sizes[piece])
        space = room.at_least(n)
        if space < 0:
            space = min((x for x in lengths if x >= n), key=lambda x: ((x + sequence_cost) / filled(x, n), x))
            number = len(used)
            used.append(0)
            capacity.append(space)
        else:
            number = open_by_room[space].pop()
            if not open_by_room[space]:
                room.remove(space)
        sequence[piece], offset[piece] = number, used[number]
        used[number] += n
        if space > n:
            open_by_room[space - n].append(number)
            room.add(space - n)
        left[n] -= 1
        if not left[n]:
            waiting.remove(n)
    cut_down = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return sequence, offset, cut_down


def pack_documents(docs: DataFrame, n_tokens: str = "n_tokens", id_col: str = "doc_id",
                   lengths: tuple[int, ...] = LENGTHS, batch_pieces: int = BATCH_PIECES) -> DataFrame:
    """One row per piece of a document: its place in a sequence.

    Returns the id, piece (from 0), start (its first token in the document),
    n_tokens, sequence, offset and sequence_length.  A document longer than the
    longest permitted length is cut into pieces of that length and a rest;
    nothing is dropped.  A document without tokens (null or below 1) has no row.
    Each task packs the rows it reads, batch_pieces pieces at a time; a sequence
    never spans two batches.
    """
    longest = max(lengths)
    n = F.col(n_tokens).cast("long")
    pieces = docs.where(n > 0).select(
        F.col(id_col), n.alias("_all"),
        F.explode(F.sequence(F.lit(0), F.floor((n - 1) / longest))).alias("piece"))
    pieces = pieces.select(id_col, "piece", (F.col("piece") * longest).alias("start"),
                           F.least(F.lit(longest), F.col("_all") - F.col("piece") * longest).alias("n_tokens"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        base, held = TaskContext.get().partitionId() << 33, []

        def placed() -> pd.DataFrame:
            nonlocal base, held
            out = pd.concat(held, ignore_index=True)
            number, offset, size = pack(out["n_tokens"].to_numpy(), lengths)
            out["sequence"], out["offset"], out["sequence_length"] = base + number, offset, size[number]
            base, held = base + len(size), []
            return out

        for batch in batches:
            for at in range(0, len(batch), batch_pieces):
                held.append(batch.iloc[at:at + batch_pieces])
                if sum(map(len, held)) >= batch_pieces:
                    yield placed()
        if held:
            yield placed()

    kind = docs.schema[id_col].dataType.simpleString()
    return pieces.mapInPandas(rows, f"`{id_col}` {kind}, piece long, start long, n_tokens long, "
                                    "sequence long, offset long, sequence_length long")


def with_word_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_tokens: the words of the text and one end mark."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[^ \\t\\n\\x0B\\f\\r]+"))
    return docs.withColumn("n_tokens", words.cast("long") + 1)


def document_packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences, in words with an end mark each."""
    return pack_documents(with_word_tokens(read_documents(spark, data_dir, "doc_id", "text")).drop("text"))
