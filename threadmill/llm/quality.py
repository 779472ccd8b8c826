"""Quality rules judged per document and per host.

A document fails on its own when it is very short or mostly repeats itself.
Hosts are then compared: each host's share of failing documents is shrunk
towards the mean of all hosts with a beta prior fitted to the hosts themselves,
so that a host with few documents is not condemned by one failure.  All
documents of a host whose shrunk share is above the limit are rejected.

Only built-in column functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.staging import read_documents, staged

BLANK = " \t\n\u000b\u000c\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.75

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def bind(value: Column, body) -> Column:
    """body(value) with value computed once per row, even where body uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of words found twice or more in the text."""
    def covered(found: Column) -> Column:
        # found: (hash, position) in order, so equal windows are neighbours
        n = F.size(found)
        starts = F.sort_array(F.filter(F.transform(found, lambda x, i: F.when(
            ((i > 0) & (F.get(found, i - 1)["h"] == x["h"]))
            | ((i < n - 1) & (F.get(found, i + 1)["h"] == x["h"])), x["p"])), lambda p: p.isNotNull()))
        step = F.aggregate(
            starts, F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last")),
            lambda s, p: F.struct((s["total"] + F.least(F.lit(window), p - s["last"])).alias("total"),
                                  p.alias("last")))
        return step["total"]

    def windows(h: Column, size: int = 1) -> Column:
        # hashes of windows of twice the size, until the size is reached; the last starts have no whole window
        if size == window:
            return bind(F.slice(h, 1, F.size(h) - (window - 1)), repeats)
        step = min(size, window - size)
        return bind(F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))), lambda g: windows(g, size + step))

    def repeats(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            bind(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("p")))), covered))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: windows(h)))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the measures of each text and base_failed; a null text counts as empty.

    Columns of docs that carry the name of a measure are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANK))) > 0)
    own = [c for c in docs.columns if c not in (*MEASURES, "base_failed", "_words", "_lines")]
    counted = docs.select(*own, F.filter(F.split(whole, "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "").alias("_words"),
                          lines.alias("_lines"))
    count = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    out = counted.select(*own, *[c.cast("long").alias(k) for k, c in count.items()])
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_verdicts(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: its documents, failures, shrunk failure rate and whether it is rejected.

    The prior Beta(a, b) has the mean and variance of the hosts' own rates
    (method of moments).  Where the hosts do not differ, or there is one host,
    the prior weighs as much as an average host.
    """
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    moments = hosts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v"), F.avg("n").alias("size"))
    spread = F.col("m") * (1 - F.col("m"))
    weight = F.when((F.col("v") > 0) & (F.col("v") < spread), spread / F.col("v") - 1).otherwise(F.col("size"))
    prior = moments.select("m", weight.alias("w"))
    shrunk = (F.col("failed") + F.col("m") * F.col("w")) / (F.col("n") + F.col("w"))
    # the prior is a single row
    return hosts.join(F.broadcast(prior)).select(
        "host", "n", "failed", shrunk.alias("host_rate"), (shrunk > max_rate).alias("host_failed"))


def judge(measures: DataFrame, host: str = "source") -> DataFrame:
    """The rows of measured() with host_rate and kept.

    kept is false if the document fails by itself or its host is rejected.
    Documents without a host (null) are judged together as one host.
    """
    rows = staged(measures.drop("host_rate", "host_failed", "kept"), "quality_measures")
    verdicts = staged(host_verdicts(rows, host), "quality_hosts").select("host", "host_rate", "host_failed")
    return (rows.join(verdicts.withColumnRenamed("host", "_host"), F.col(host).eqNullSafe(F.col("_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .drop("_host", "host_failed"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, data_dir, "doc_id", "source", "text")
    return judge(measured(docs).drop("text")).select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")
