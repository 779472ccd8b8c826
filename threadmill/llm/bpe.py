"""Byte-level BPE encoding by replaying the merges over a whole corpus block.

The distinct pieces of many documents form a lexicon.  An index from each
mergeable pair to its positions in the lexicon lets every merge run once, in the
order of its rank, over all pieces at once; only the pairs beside a merged one
are looked up again.  Documents are then written from the encoded lexicon.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from threadmill.llm.batches import Numbered, blocks
from threadmill.llm.staging import read_documents

# the split pattern of the byte_bpe_50k vocabulary
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 12 << 20
UNITS_HELD = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a vocabulary: which pair of token ids makes which token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(self.tokens) + 1
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        made = np.fromiter(pairs.values(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys, self.made = np.append(keys[order], np.iinfo(np.int64).max), np.append(made[order], self.width)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes; the vocabulary's width if it makes none."""
        key = left * self.width + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.made[at], self.width)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.full(int(sizes.sum()) + len(pieces) + 1, -1)  # a -1 before, between and after the pieces
        owner = np.repeat(np.arange(len(pieces)), sizes)
        at = np.arange(len(owner)) + owner + 1
        ids[at] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

        waiting: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def index(places: np.ndarray) -> None:
            """File the pairs that begin at these places by rank."""
            if not len(places):
                return
            rank = self.rank(ids[places], ids[after[places]])
            places, rank = places[rank < self.width], rank[rank < self.width]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, found in zip(rank[np.append(0, cuts)].tolist() if len(rank) else [], np.split(places, cuts)):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(heap, r)
                waiting[r].append(found)

        index(at)
        while heap:
            r = heapq.heappop(heap)
            places = waiting.pop(r)
            places = np.sort(np.concatenate(places))
            places = places[np.diff(places, prepend=-1) > 0]
            places = places[self.rank(ids[places], ids[after[places]]) == r]  # some were merged with others since
            if len(places) > 1:
                # of pairs that overlap in a run, the first, third, ... merge
                chained = np.append(False, after[places[:-1]] == places[1:])
                start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(places))))
                places = places[(np.arange(len(places)) - start) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            ids[places], ids[gone] = r, -2
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            index(np.concatenate([left, places]))
        kept = ids[at] >= 0
        return ids[at][kept], np.bincount(owner[kept], minlength=len(pieces))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def joined(values: np.ndarray, bounds: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked segments of values, one after another, and their bounds; segment i lies between bounds i and i + 1."""
    starts = bounds[picked]
    sizes = bounds[picked + 1] - starts
    to = np.append(0, np.cumsum(sizes))
    return values[np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)], to


class Lexicon:
    """The distinct units of the texts seen so far, with their token ids.

    The split pattern always cuts before a single blank between other
    characters, so texts are cut there first and each distinct unit is matched
    once.  A unit is filed under itself without its blank, the first of a text
    in a tuple.  Where a blank stands beside other white space the whole text is
    matched, and its matches are filed as bytes.
    """

    def __init__(self, merges: Merges):
        self.merges = merges
        self.units = Numbered()
        self.ids, self.bounds = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.uncut = np.zeros(0, bool)

    def learn(self) -> None:
        """Encode the units that have been numbered since the last call, by one replay of the merges."""
        pieces, order, sizes, uncut = Numbered(), [], [], []
        for unit in islice(self.units, len(self.uncut), None):
            if isinstance(unit, bytes):
                found, beside = [unit], False
            elif isinstance(unit, tuple):
                found, beside = PATTERN.findall(unit[0]), unit[0][-1:].isspace()
            else:
                found, beside = PATTERN.findall(" " + unit), not unit or unit[0].isspace() or unit[-1].isspace()
            order += [pieces[m] for m in found]
            sizes.append(len(found))
            uncut.append(beside)
        ids, n = self.merges.encode([m if isinstance(m, bytes) else m.encode() for m in pieces])
        ids, to = joined(ids, np.append(0, np.cumsum(n)), np.array(order, np.int64))
        self.bounds = np.append(self.bounds, to[np.cumsum(sizes, dtype=np.int64)] + len(self.ids))
        self.ids = np.append(self.ids, ids)
        self.uncut = np.append(self.uncut, np.array(uncut, bool))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        number = self.units.__getitem__
        used = []
        for text in texts:
            first, *rest = text.split(" ")
            used.append(np.fromiter(map(number, [(first,), *rest]), np.int32, len(rest) + 1))
        self.learn()
        for i, units in enumerate(used):
            if self.uncut[units].any():
                used[i] = np.fromiter(map(number, map(str.encode, PATTERN.findall(texts[i]))), np.int32)
        self.learn()
        for units in used:
            yield joined(self.ids, self.bounds, units)[0]


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text: str = "text",
           digests: bool = False, block_bytes: int = BLOCK_BYTES, units_held: int = UNITS_HELD) -> DataFrame:
    """id_col, n_tokens and ids (array of token ids) of every row; a null text is empty and has no ids.

    With digests, ids_sha256 (of the decimal ids, joined by blanks) and
    decoded_sha256 (of the bytes decoded from the ids) stand in place of ids.
    A worker holds block_bytes of text at a time, or one text if it is longer,
    and starts a new lexicon when the old one has more than units_held units.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(shared.value)
        names = [str(i) for i in range(merges.width)]
        lexicon = Lexicon(merges)
        for block in blocks(batches, text, block_bytes):
            if len(lexicon.units) > units_held:
                lexicon = Lexicon(merges)
            found = lexicon.encode([t or "" for t in block.column(text).to_pylist()])
            if digests:
                n, ids_sha, text_sha = [], [], []
                for ids in map(np.ndarray.tolist, found):
                    n.append(len(ids))
                    ids_sha.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    text_sha.append(hashlib.sha256(merges.decode(ids)).hexdigest())
                columns = [pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            else:
                ids = list(found)
                ends = np.cumsum([0, *map(len, ids)])
                columns = [pa.array(np.diff(ends), pa.int64()), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, []]), pa.int32()))]
            yield pa.RecordBatch.from_arrays([block.column(id_col), *columns], names=[id_col, *made])

    made = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids"]
    kinds = ["long", "string", "string"] if digests else ["long", "array<int>"]
    schema = ", ".join([f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}",
                        *map(" ".join, zip(made, kinds))])
    return docs.select(id_col, text).mapInArrow(rows, schema)


def token_digest_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, by the vocabulary in tokenizer_dir.

    tokenizer_dir defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return encode(read_documents(spark, data_dir, "doc_id", "text"), ranks, digests=True)
