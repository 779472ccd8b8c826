"""Periodic runs: stretches of a text in which the same few words come again and again.

The words of many texts are compressed in turns: equal neighbours become one
symbol with a count, then pairs of different neighbours become one symbol.  Which
pairs do is decided by the symbols alone, so equal stretches are compressed
alike but for their ends.  The result is a grammar in which two places can be
compared by a few symbols on each level, which tells how far the texts agree
from there on.

A run with period q is at least four periods long, so one of every 3q places lies
in it with the same word q further on.  Only those places are tried, and how far
the agreement reaches to both sides gives the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.batches import Numbered, blocks
from threadmill.llm.shingles import mixed

REPEATS = 4
SHORTEST = 6
TOP = 8


@dataclass(frozen=True)
class Level:
    """Symbols of one level; block b of the next level up holds those from first[b] to first[b + 1]."""

    symbols: np.ndarray
    first: np.ndarray
    block: np.ndarray
    counted: bool  # blocks are equal neighbours, not pairs

    def mirrored(self) -> Level:
        n = len(self.symbols)
        return Level(self.symbols[::-1], n - self.first[::-1], len(self.first) - 2 - self.block[::-1], self.counted)


class Grammar:
    """Levels from the given symbols up to a few per text.

    Texts are runs of symbols of 0 and above, with a different negative symbol
    before, between and after them.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self.top = symbols
        name = int(symbols.max(initial=0)) + 1
        while np.diff(np.flatnonzero(self.top < 0)).max(initial=0) > TOP + 1:
            s = self.top
            first = np.flatnonzero(np.append(True, s[1:] != s[:-1]))
            if len(first) < len(s):
                size = np.diff(np.append(first, len(s)))
                up, long = s[first], size > 1
                _, new = np.unique(up[long] * (len(s) + 1) + size[long], return_inverse=True)
                up[long] = name + new
                name += int(new.max()) + 1
                self._add(first, up, True)
                s = self.top
            opens = mixed(s.view(np.uint64) + np.uint64(len(self.levels) << 40)) >> np.uint64(63) == 1
            pair = np.append(opens[:-1] & ~opens[1:] & (s[:-1] >= 0) & (s[1:] >= 0), False)
            if pair.any():
                first = np.flatnonzero(~np.append(False, pair[:-1]))
                up, joins = s[first], pair[first]
                at = first[joins]
                _, new = np.unique(s[at] << 32 | s[at + 1], return_inverse=True)
                up[joins] = name + new
                name += int(new.max()) + 1
                self._add(first, up, False)
            else:  # the same symbols are dealt anew on the next level
                self._add(np.arange(len(s)), s, False)

    def _add(self, first: np.ndarray, up: np.ndarray, counted: bool) -> None:
        starts = np.zeros(len(self.top), np.int64)
        starts[first] = 1
        self.levels.append(Level(self.top, np.append(first, len(self.top)), np.cumsum(starts) - 1, counted))
        self.top = up

    def mirrored(self) -> Grammar:
        """The grammar of the symbols read backwards."""
        other = object.__new__(Grammar)
        other.levels, other.top = [level.mirrored() for level in self.levels], self.top[::-1]
        return other

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from each place in a on equal those from the place in b, which is another one."""
        begin, which = a, np.arange(len(a))
        parted = []  # per level, the places at which symbols differ
        for level in self.levels:
            s, first = level.symbols, level.first
            same = s[a] == s[b]
            ended = [(which[~same], a[~same], b[~same])]
            which, a, b = which[same], a[same], b[same]
            up_a, up_b = level.block[a], level.block[b]
            inside = (first[up_a] < a) | (first[up_b] < b)
            rest_a, rest_b = first[up_a + 1] - a, first[up_b + 1] - b
            uneven = inside & (rest_a != rest_b)
            step = np.minimum(rest_a, rest_b)[uneven]
            ended.append((which[uneven], a[uneven] + step, b[uneven] + step))
            parted.append(ended)
            which, a, b = which[~uneven], (up_a + inside)[~uneven], (up_b + inside)[~uneven]
        going = np.flatnonzero(self.top[a] == self.top[b])
        a, b = a.copy(), b.copy()
        while len(going):
            a[going] += 1
            b[going] += 1
            going = going[self.top[a[going]] == self.top[b[going]]]
        for level, ended in zip(self.levels[::-1], parted[::-1]):
            s, first = level.symbols, level.first
            size = np.minimum(first[a + 1] - first[a], first[b + 1] - first[b]) if level.counted else 1
            a, b = first[a], first[b]
            step = np.where(s[a] == s[b], size, 0)
            which, a, b = map(np.concatenate, zip((which, a + step, b + step), *ended))
        out = np.zeros(len(begin), np.int64)
        out[which] = a - begin[which]
        return out


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of every run in texts of word numbers, in that order."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    gap = np.arange(-1, -len(texts) - 2, -1)
    symbols = np.concatenate([gap[:1], *(part for i, t in enumerate(texts) for part in (t, gap[i + 1:i + 2]))])
    begins = np.append(0, np.cumsum(sizes + 1))[:-1] + 1

    def counted(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place as often as told, and the number of the repetition."""
        owner = np.repeat(np.arange(len(times)), times)
        return owner, np.arange(len(owner)) - np.repeat(np.cumsum(times) - times, times)

    text, period = counted(np.where(sizes >= SHORTEST, sizes // REPEATS, 0))
    period += 1
    step = (REPEATS - 1) * period
    which, nth = counted(-(-(sizes[text] - period) // step))
    text, period = text[which], period[which]
    at = begins[text] + nth * step[which]
    hit = symbols[at] == symbols[at + period]
    text, period, at = text[hit], period[hit], at[hit]
    if not len(at):
        return text, at, at, period

    grammar = Grammar(symbols)
    after = grammar.common(at, at + period)
    before = grammar.mirrored().common(len(symbols) - at, len(symbols) - at - period)
    start, length = at - before, before + period + after
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    text, start, length, period = text[long], start[long], length[long], period[long]
    # a multiple of a run's period finds the same stretch; the smallest counts
    order = np.lexsort((period, length, start))
    start, length = start[order], length[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    text, start, length, period = text[order][new], start[new], length[new], period[order][new]
    order = np.lexsort((period, start))
    return text[order], (start - begins[text])[order], length[order], period[order]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """id_col, n_words, runs and collapsed of every row of docs.

    Words are split at ASCII white space.  A run is a stretch of words with a
    smallest period q, at least SHORTEST words and REPEATS periods long, that
    can't be extended.  runs holds start (from 0), length and period of each, by
    start and period.  collapsed is the text with each run cut down to its first
    q words, joined by blanks.  A null text is empty.  Repeated rows each have
    their row; other columns are not read.
    """
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            number = Numbered().__getitem__
            words = [(t or b"").split() for t in block.column(text).cast(pa.binary()).to_pylist()]
            where, start, length, period = find_runs([np.fromiter(map(number, w), np.int64, len(w)) for w in words])
            bounds = np.searchsorted(where, np.arange(len(words) + 1))
            out = []
            for i, w in enumerate(words):
                if bounds[i] < bounds[i + 1]:
                    change = np.zeros(len(w) + 1, np.int64)
                    mine = slice(bounds[i], bounds[i + 1])
                    np.add.at(change, (start + period)[mine], 1)
                    np.add.at(change, (start + length)[mine], -1)
                    w = [w[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append(b" ".join(w).decode())
            runs = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [block.column(id_col), pa.array(map(len, words), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(out, pa.string())],
                names=[id_col, "n_words", "runs", "collapsed"])

    return docs.select(id_col, text).mapInArrow(
        rows, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, runs {kind}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and of the collapsed text.

    docs has doc_id and text.  exponent_milli is a thousand times length by period, rounded down.
    """
    # of equal exponents, the smallest start and then period
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select(
        "doc_id", "runs", best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.call_function("div", 1000 * F.col("best.length"), -F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
