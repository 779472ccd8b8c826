"""Language identification by words first, then by ever shorter character n-grams.

A known word is scored by its log frequency in each language.  A word the model
has not learned is scored by its longest character n-grams that it has; only if
none of those is known do shorter ones count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.batches import Numbered, blocks
from threadmill.llm.staging import read_documents, staged

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
UNKNOWN = "und"
HASH_STEPS = 1 << 48


def letter_words(piece: str) -> list[str]:
    """Runs of letters in lower case."""
    return [w for w in ("".join(filter(str.isalpha, x)) for x in LETTERS.findall(piece.lower())) if w]


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its ends marked; single characters are unmarked."""
    marked = f"<{word}>" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order; log frequencies per language, a row for each known unit.

    places[0] gives the rows of words, places[n] those of n-grams.
    """

    languages: list[str]
    places: list[dict[str, int]]
    logs: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word per language by its longest known units; zeros if none is known."""
        out = np.zeros((len(words), len(self.languages)))
        place = np.fromiter((self.places[0].get(w, -1) for w in words), np.int64, len(words))
        out[place >= 0] = self.logs[place[place >= 0]]
        left = np.flatnonzero(place < 0)
        for n in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            parts = [grams(words[i], n) for i in left]
            place = np.fromiter((self.places[n].get(g, -1) for p in parts for g in p), np.int64)
            owner = np.repeat(np.arange(len(left)), [len(p) for p in parts])[place >= 0]
            place = place[place >= 0]
            found = np.bincount(owner, minlength=len(left))
            total = column_sums(owner, self.logs[place], len(left))
            out[left[found > 0]] = total[found > 0] / found[found > 0, None]
            left = left[found == 0]
        return out


def column_sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of values by their owner, from 0 to n - 1."""
    return np.stack([np.bincount(owner, values[:, i], n) for i in range(values.shape[1])], axis=1) \
        if values.shape[1] else np.zeros((n, 0))


def hash_steps(wanted: int, rows: int) -> int:
    """How many of the HASH_STEPS hash values pick about the wanted number of rows, and never none."""
    return max(1, HASH_STEPS * min(wanted, rows) // max(1, rows))


def learn(labelled: DataFrame, max_docs: int = 20_000, max_units: int = 50_000) -> LanguageModel:
    """Fit the model to rows (text, lang).

    About max_docs rows are used, chosen by a hash of the text, and the
    max_units most frequent words and n-grams of each length are kept; both
    bound what reaches the driver.  Rows without text or lang teach nothing.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(HASH_STEPS)) < hash_steps(max_docs, rows.count()))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words: dict[str, Counter] = {}
            for text, lang in zip(block.column("text").to_pylist(), block.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(text.split())
            for lang, pieces in words.items():
                units = [Counter() for _ in range(LONGEST_GRAM + 1)]
                for piece, times in pieces.items():
                    for word in letter_words(piece):
                        units[0][word] += times
                for word, times in units[0].items():
                    for n in range(1, LONGEST_GRAM + 1):
                        for gram in grams(word, n):
                            units[n][gram] += times
                for n, found in enumerate(units):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n] * len(found), pa.int32()), pa.array(list(found), pa.string()),
                         pa.array([lang] * len(found), pa.string()), pa.array(found.values(), pa.int64())],
                        names=["size", "unit", "lang", "n"])

    units = staged(rows.mapInArrow(counts, "size int, unit string, lang string, n long").groupBy(
        "size", "unit", "lang").agg(F.sum("n").alias("n")), "language_units")
    languages = sorted(r.lang for r in units.select("lang").distinct().collect())
    of = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}")
          for i, lang in enumerate(languages)]
    places, logs, rows_before = [], [], 0
    for size in range(LONGEST_GRAM + 1):
        top = units.where(F.col("size") == size).groupBy("unit").agg(F.sum("n").alias("total"), *of).orderBy(
            F.desc("total"), "unit").limit(max_units).toPandas()
        n = top.iloc[:, 2:].to_numpy(float)
        logs.append(np.log((n + 0.5) / (n.sum(0) + 0.5 * (len(top) + 1))))
        places.append({unit: rows_before + i for i, unit in enumerate(top["unit"])})
        rows_before += len(top)
    return LanguageModel(languages, places, np.concatenate(logs))


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text",
            cached: int = 300_000) -> DataFrame:
    """The columns keep of docs with lang_pred and score, the language's share of the likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language.  Equal languages go to the first
    in alphabetical order.  Texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        pieces, scores = Numbered(), np.zeros((0, len(model.languages) + 1))
        for block in blocks(batches, text):
            if len(pieces) > cached:
                pieces, scores = Numbered(), scores[:0]
            used = [np.fromiter(map(pieces.__getitem__, (t or "").split()), np.int64)
                    for t in block.column(text).to_pylist()]
            words = [letter_words(piece) for piece in islice(pieces, len(scores), None)]
            owner = np.repeat(np.arange(len(words)), [len(w) for w in words]).astype(int)
            found = model.word_scores([w for ws in words for w in ws])
            scores = np.concatenate([scores, column_sums(owner, np.pad(found, ((0, 0), (0, 1)), constant_values=1),
                                                         len(words))])
            total = np.array([scores[x].sum(0) for x in used]).reshape(len(used), -1)
            known = total[:, -1] > 0 if model.languages else np.zeros(len(used), bool)
            best, share = np.full(len(used), UNKNOWN, object), np.zeros(len(used))
            if known.any():
                logs = total[known, :-1]
                best[known] = np.array(model.languages, object)[logs.argmax(1)]
                share[known] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in keep), pa.array(best, pa.string()), pa.array(share, pa.float64())],
                names=[*keep, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, text).mapInArrow(rows, f"{schema}, lang_pred string, score double")


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row by its id, stable over runs and sizes; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds; the fourth is marked held_out."""
    docs = read_documents(spark, data_dir, "doc_id", "text", "lang").withColumn(
        "held_out", fold("doc_id", 4) == 2)
    model = learn(docs.where(~F.col("held_out")))
    return predict(docs, model, ["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score")
