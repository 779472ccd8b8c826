"""Token ids of documents in shard files, with constant-time access by document key.

A store is a folder with three Parquet tables:

*   ``shards``: one row per shard, whose ``ids`` are the raw ids of its documents, one after
    another, as little-endian unsigned 32-bit integers.  Documents and shards are in the order of the keys.
*   ``parts``: how many ids lie before those that each writing task wrote.
*   ``index``: one row per bucket of keys, with a minimal perfect hash of the bucket's keys.  It gives
    each key a slot of its own, where the shard, the place in it and a fingerprint of the key are stored.

The fingerprint tells keys that the store lacks.  Nothing but Spark's readers and
writers touches the files, so a store can lie wherever Spark can write.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from string import ascii_letters, ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmill.llm.batches import Numbered, blocks
from threadmill.llm.bpe import joined
from threadmill.llm.shingles import mixed
from threadmill.llm.staging import read_documents, staged
from threadmill.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SHARD_IDS = 1 << 16
BUCKET_KEYS = 1 << 14
FEW_SHARDS = 100
PIECES_HELD = 600_000
TOGETHER = 1_000  # pieces sent to the tokenizer at once


def _only_lowers_letters(tokenizer: Tokenizer) -> bool:
    """True if words of ASCII letters reach the tokenizer's model whole and in lower case."""
    first, cut = tokenizer.normalizer, tokenizer.pre_tokenizer
    return bool(first and cut) and first.normalize_str(ascii_letters) == 2 * ascii_lowercase and [
        word for word, _ in cut.pre_tokenize_str(2 * ascii_lowercase)] == [2 * ascii_lowercase] and not any(
        t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())


class PieceEncoder:
    """Encodes texts with a vocabulary that cuts at ASCII white space and before a mark that follows a letter.

    Each distinct piece between such cuts goes through the tokenizer once.
    Words of the letters A-Z go straight to its model, if all that comes before the model is that they become a-z.
    Other pieces are sent together, with a special token of the vocabulary between them.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self.tokenizer = tokenizer
        self.mark = next(((i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special), None)
        self.model = tokenizer.model if _only_lowers_letters(tokenizer) else None
        self.pieces = Numbered()
        self.end = self.pieces[None]
        self.ids, self.bounds = np.array([end_id], np.uint32), np.array([0, 1], np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _learn(self) -> None:
        """Encode the pieces that have been numbered since the last call."""
        new = list(islice(self.pieces, len(self.bounds) - 1, None))
        plain = np.fromiter((self.model is not None and p.isascii() and p.isalpha() for p in new), bool, len(new))
        words = [[t.id for t in self.model.tokenize(new[i].lower())] for i in np.flatnonzero(plain).tolist()]
        ids, sizes = [np.fromiter(chain.from_iterable(words), np.uint32)], [np.fromiter(map(len, words), np.int64)]
        others = [new[i] for i in np.flatnonzero(~plain).tolist()]
        for at in range(0, len(others), TOGETHER):
            some = others[at:at + TOGETHER]
            if self.mark:
                found = self._encode([self.mark[1].join(some)])[0]
                cuts = np.flatnonzero(found == self.mark[0])
            if self.mark and len(cuts) == len(some) - 1:
                sizes.append(np.diff(cuts, prepend=-1, append=len(found)) - 1)
                ids.append(np.delete(found, cuts))
            else:  # a piece holds that token itself
                found = self._encode(some)
                ids.append(np.concatenate(found))
                sizes.append(np.fromiter(map(len, found), np.int64))
        # back from words and others to the order of their numbers
        place = np.argsort(np.argsort(~plain, kind="stable"))
        ids, bounds = joined(np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(sizes))), place)
        self.ids = np.append(self.ids, ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + bounds[1:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with an end after each, and the number of ids of each."""
        texts = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()),
                                           pattern="([A-Za-z])([.,;:!?])", replacement=r"\1 \2")
        cut = pc.ascii_split_whitespace(texts)
        found = cut.flatten().dictionary_encode()
        # no piece holds a line break, and one long string is quicker to hand over than many short ones
        n, distinct = len(found.dictionary), found.dictionary.cast(pa.string())
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), distinct), "\n")[0].as_py()
        number = np.fromiter(map(self.pieces.__getitem__, whole.split("\n")[:n]), np.int64, n)
        self._learn()
        sizes = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
        used = np.insert(number[found.indices.to_numpy()], np.cumsum(sizes), self.end)
        ids, to = joined(self.ids, self.bounds, used)
        return ids, np.diff(to[np.append(0, np.cumsum(sizes + 1))])


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str, end_id: int) -> PieceEncoder:
    """The encoder of this worker process, which knows the pieces of its earlier tasks."""
    return PieceEncoder(Tokenizer.from_str(vocabulary), end_id)


class PerfectHash:
    """Gives each of n keys its own slot from 0 to n - 1.

    Each level has two bits per key that is left.  Keys that are alone at their
    place set its bit; the others go on to the next level.  A key's slot is the
    number of bits set before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.cumsum(bits)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.view(np.uint64) + mixed(np.uint64([level + 1]))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct 64-bit keys."""
        sizes, levels = [], [np.zeros(0, bool)]
        while len(keys):
            sizes.append(2 * len(keys))
            places = cls._places(keys, len(sizes), sizes[-1])
            alone = np.bincount(places, minlength=sizes[-1]) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(sizes, np.concatenate(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys; -1 for some, but not all, that were not among those hashed."""
        out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes, 1):
            places = before + self._places(keys[left], level, size)
            hit = self.bits[places]
            out[left[hit]] = self.rank[places[hit]] - 1
            left, before = left[~hit], before + size
        return out


def _hashes(key: str, copy: str) -> list[Column]:
    """The hash by which a key is filed, and an independent one as its fingerprint."""
    return [F.xxhash64(key, copy).alias("id_hash"), F.xxhash64(copy, key, F.lit("print")).alias("print")]


def write_store(docs: DataFrame, path: str, tokenizer: Tokenizer, end_id: int = END_ID, id_col: str = "doc_id",
                text: str = "text", shard_ids: int = SHARD_IDS, bucket_keys: int = BUCKET_KEYS) -> None:
    """Encode every row of docs and write a store into the new folder path.

    A null or empty text has only the end id.  Rows that repeat an id are numbered by ``copy`` from 0, in
    the order of their texts' hashes; a null id is a key like others.  A shard is closed once it holds
    shard_ids ids, and holds each of its documents whole.  Other columns of docs are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer.to_str())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part = TaskContext.get().partitionId()
        number, start, last, copy = part << 32, 0, None, -1
        keys, copies, firsts, sizes, held, n_held = [], [], [], [], [], 0

        def closed() -> pa.RecordBatch:
            nonlocal number, start, n_held
            ids = np.concatenate(held).astype("<u4")
            row = {"part": part, "shard": number, "start": start, "n_ids": len(ids), "keys": list(keys),
                   "copies": list(copies), "firsts": list(firsts), "sizes": list(sizes), "ids": ids.tobytes()}
            number, start, n_held = number + 1, start + len(ids), 0
            for x in (keys, copies, firsts, sizes, held):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema)

        for block in blocks(batches, text):
            schema = pa.schema({"part": pa.int64(), "shard": pa.int64(), "start": pa.int64(), "n_ids": pa.int64(),
                                "keys": pa.list_(block.schema.field(id_col).type), "copies": pa.list_(pa.int64()),
                                "firsts": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32()), "ids": pa.binary()})
            encoder = worker_encoder(shared.value, end_id)
            if len(encoder.pieces) > PIECES_HELD:
                worker_encoder.cache_clear()
            ids, n = encoder.encode(block.column(text))
            ends = np.cumsum(n)
            for key, size, end in zip(block.column(id_col).to_pylist(), n.tolist(), ends.tolist()):
                copy = copy + 1 if key == last and copy >= 0 else 0
                last = key
                keys.append(key)
                copies.append(copy)
                firsts.append(n_held)
                sizes.append(size)
                held.append(ids[end - size:end])
                n_held += size
                if n_held >= shard_ids:
                    yield closed()
        if keys:
            yield closed()

    kind = docs.schema[id_col].dataType.simpleString()
    in_order = docs.select(id_col, text).repartitionByRange(id_col).sortWithinPartitions(id_col, F.xxhash64(text))
    # the writer looks at a row group's size only after so many rows, which are large here
    in_order.mapInArrow(
        shards, f"part long, shard long, start long, n_ids long, `keys` array<{kind}>, copies array<long>, "
                "firsts array<int>, sizes array<int>, ids binary").write.option("parquet.block.size.row.check.min", 16).option(
        "parquet.block.size", 32 << 20).parquet(f"{path}/shards")
    written = spark.read.parquet(f"{path}/shards")

    # one row per task that wrote shards
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before")).write.parquet(f"{path}/parts")


    entries = written.select("shard", F.explode(F.arrays_zip("keys", "copies", "firsts", "sizes")).alias("e")).select(
        "shard", F.col("e.keys").alias("key"), F.col("e.copies").alias("copy"), F.col("e.firsts").alias("first"),
        F.col("e.sizes").alias("n_tokens"))
    buckets = max(1, -(-entries.count() // bucket_keys))

    def hashed(entries: pd.DataFrame) -> pd.DataFrame:
        perfect = PerfectHash.of(entries["id_hash"].to_numpy())
        at = np.argsort(perfect.slots(entries["id_hash"].to_numpy()))
        row = {c: entries[c].to_numpy()[at] for c in ("print", "shard", "first", "n_tokens")}
        return pd.DataFrame([{"bucket": entries["bucket"].iloc[0], "levels": perfect.sizes,
                              "bits": np.packbits(perfect.bits).tobytes(), **row}])

    entries.select(*_hashes("key", "copy"), "shard", "first", "n_tokens").withColumn(
        "bucket", F.pmod("id_hash", F.lit(buckets))).groupBy("bucket").applyInPandas(
        hashed, "bucket long, levels array<int>, bits binary, print array<long>, shard array<long>, "
                "first array<int>, n_tokens array<int>").withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/index")


def stored_keys(spark: SparkSession, path: str) -> DataFrame:
    """key and copy of every document of a store."""
    return spark.read.parquet(f"{path}/shards").select(F.explode(F.arrays_zip("keys", "copies")).alias("e")).select(
        F.col("e.keys").alias("key"), F.col("e.copies").alias("copy"))


def _places(keys: DataFrame, path: str) -> DataFrame:
    """key, copy, shard, first and n_tokens of the keys that the index of a store holds."""
    index = keys.sparkSession.read.parquet(f"{path}/index")
    kind = keys.schema["key"].dataType.simpleString()
    buckets = index.agg(F.coalesce(F.max("buckets"), F.lit(1))).head()[0]

    def found(keys: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if index.empty:
            return pd.DataFrame({c: [] for c in ("key", "copy", "shard", "first", "n_tokens")})
        bucket = index.iloc[0]
        n_bits = int(np.sum(bucket["levels"]))
        perfect = PerfectHash(list(bucket["levels"]),
                              np.unpackbits(np.frombuffer(bucket["bits"], np.uint8), count=n_bits).astype(bool))
        slots = perfect.slots(keys["id_hash"].to_numpy())
        held = (slots >= 0) & (bucket["print"][slots] == keys["print"].to_numpy())
        return keys.loc[held, ["key", "copy"]].assign(
            **{c: bucket[c][slots[held]] for c in ("shard", "first", "n_tokens")})

    asked = keys.select("key", "copy", *_hashes("key", "copy")).withColumn("bucket", F.pmod("id_hash", F.lit(buckets)))
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(
        found, f"key {kind}, copy long, shard long, first int, n_tokens int")


def read_ids(keys: DataFrame, path: str, value: Callable[[memoryview], object] = bytes, kind: str = "binary") -> DataFrame:
    """key, copy, start (ids of all documents before it), n_tokens and value of the documents with these keys.

    keys has the columns key and copy; copy is 0 but for ids that repeat.  Keys that the store lacks have no row.
    value, of the Spark type kind, is made of a document's raw ids where its shard is read, so only the result
    moves.  For a few keys, only their shards are read.
    """
    spark = keys.sparkSession
    places = staged(_places(keys, path), "token_places")
    shards = spark.read.parquet(f"{path}/shards").select("shard", "part", "start", "firsts", "sizes", "ids")
    wanted = [r.shard for r in places.select("shard").distinct().limit(FEW_SHARDS + 1).collect()]
    if len(wanted) <= FEW_SHARDS:
        shards = shards.where(F.col("shard").isin(wanted))

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, part, start, firsts, sizes, ids = (batch.column(i)[row] for i in range(6))
                firsts, raw = firsts.values.to_numpy(), memoryview(ids.as_buffer())
                values = [value(raw[4 * a:4 * b]) for a, b in zip(firsts, firsts + sizes.values.to_numpy())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(values), pa.int64()), pa.array([part.as_py()] * len(values), pa.int64()),
                     pa.array(firsts), pa.array(start.as_py() + firsts.astype(np.int64)), pa.array(values)],
                    names=["shard", "part", "first", "in_part", "value"])

    documents = shards.mapInArrow(taken, f"shard long, part long, first int, in_part long, value {kind}").join(
        spark.read.parquet(f"{path}/parts"), "part")
    return places.join(documents, ["shard", "first"]).select(
        "key", "copy", (F.col("ids_before") + F.col("in_part")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "value")


def token_store_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents into a store below the scratch folder and read each back by its key.

    tokenizer_dir holds the vocabulary and defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    path = scratch_path(spark, "token_store")
    write_store(read_documents(spark, data_dir, "doc_id", "text"), path, tokenizer)
    return read_ids(stored_keys(spark, path), path, zlib.crc32, "long").select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.col("value").alias("ids_crc32"))
