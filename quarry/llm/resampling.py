"""Importance resampling: draw the documents that look most like a target corpus.

Texts are bags of hashed word runs. Every bucket has a gain, the log of how much more often the target
has it than the corpus; a document's weight is the sum of its gains, looked up in an array. Random
(Gumbel) noise, fixed by the document's id, turns the highest scores into a draw without replacement
whose chances follow the weights.

The lowest score that still wins is found without a sort of the corpus: random pivots are counted
against all remaining rows, exactly, until the wanted place is reached. Only the winners are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.checksums import run_crcs, word_crcs
from quarry.llm.ranks import ranks
from quarry.llm.words import ALPHANUMERIC, find_words, pieces
from quarry.session import materialize
from quarry.sources import read_table

#: Pivots that one pass over the remaining rows is counted against.
PIVOTS = 15
_LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class ResamplingRule:
    """Features are runs of 1 to ``run`` words in ``buckets`` buckets; ``percent`` of the documents with
    at least ``least_words`` words are drawn. ``seed`` fixes the noise."""

    run: int = 3
    buckets: int = 10_000
    percent: int = 5
    least_words: int = 20
    seed: int = 42


def _features(column: pa.Array, rule: ResamplingRule) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: words per text, and every feature's text (counted within the run) and bucket."""
    for start, stop, data, offsets in pieces(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        counts = np.diff(words.first)
        owner = np.repeat(np.arange(stop - start), counts)
        crcs = word_crcs(ALPHANUMERIC.normal[data], words.start, words.end)
        owners, buckets = [], []
        for n, run in enumerate(run_crcs(crcs, words.end - words.start, rule.run)):
            whole = owner[:len(run)] == owner[n:n + len(run)]
            owners.append(owner[:len(run)][whole])
            buckets.append((run[whole] % np.uint32(rule.buckets)).astype(np.int64))
        yield counts, np.concatenate(owners), np.concatenate(buckets)


def feature_counts(texts: DataFrame, rule: ResamplingRule = ResamplingRule()) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket. Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(rule.buckets, np.int64)
        for batch in batches:
            for _, _, buckets in _features(batch.column(0), rule):
                held += np.bincount(buckets, minlength=rule.buckets)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(rule.buckets, np.int64)
    for bucket, n in found.collect():  # one row a bucket at most
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target to corpus, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + size) / ((corpus + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down; it depends on the seed and the id alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    unit = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(unit)))


def importance_scores(docs: DataFrame, target: DataFrame, rule: ResamplingRule = ResamplingRule()) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``docs`` (doc_id, text).

    ``target`` has text. Null and empty texts have no features and weight 0. A null doc_id gets the noise
    of an empty id. Repeated rows are scored one by one; other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, rule), feature_counts(target, rule))
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(counts, np.bincount(owner, minlength=len(counts)), np.bincount(owner, shared.value[buckets], len(counts)))
                     for counts, owner, buckets in _features(batch.column(1), rule)]
            found = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), rule.seed))


def _key() -> Column:
    """Sorts the highest score first and then the smallest doc_id; rows without one come last."""
    return F.struct((-F.col("score")).alias("score"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"))


def _literal(key: tuple[int, int]) -> Column:
    return F.struct(F.lit(key[0]).cast("long").alias("score"), F.lit(key[1]).cast("long").alias("doc_id"))


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The k-th smallest ``key`` (from 1) of ``keys``, which must hold at least k rows.

    Each pass counts the rows below and equal to a few random pivots and goes on with the rows between
    the two that enclose the wanted place. Only pivots and counts reach the driver.
    """
    turn = 0
    while True:
        turn += 1
        drawn = keys.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()
        chosen = sorted({tuple(r["key"]) for r in drawn})
        counts = keys.agg(*[F.count_if(F.col("key") < _literal(p)) for p in chosen],
                          *[F.count_if(F.col("key") == _literal(p)) for p in chosen]).first()
        below, same = counts[:len(chosen)], counts[len(chosen):]
        remaining, passed = keys, 0
        for pivot, less, equal in zip(chosen, below, same):
            if less < k <= less + equal:
                return pivot
            if less >= k:
                remaining = remaining.filter(F.col("key") < _literal(pivot))
                break
            remaining, passed = keys.filter(F.col("key") > _literal(pivot)), less + equal
        keys, k = remaining, k - passed


def draw(scores: DataFrame, rule: ResamplingRule = ResamplingRule()) -> DataFrame:
    """``scores`` (see ``importance_scores``) with ``rank``: 1, 2, 3... for the drawn rows, null for others.

    Ties go to the smaller doc_id; among rows equal in both, any may take the last places.
    """
    rows = materialize(scores.withColumn("key", _key()))
    fit = F.col("n_words") >= rule.least_words
    wanted = rows.filter(fit).count() * rule.percent // 100
    if not wanted:
        return rows.drop("key").withColumn("rank", F.lit(None).cast("long"))
    wins = fit & (F.col("key") <= _literal(kth_key(rows.filter(fit).select("key"), wanted)))
    place = F.when(F.col("place") < wanted, F.col("place") + 1)
    winners = ranks(rows.filter(wins), [], [F.col("key")], "place").withColumn("rank", place.cast("long"))
    others = rows.filter(~wins).withColumn("rank", F.lit(None).cast("long"))
    return winners.select(others.columns).union(others).drop("key")


def document_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents`` by their likeness to the ``benchmark`` texts and draw 5% of them."""
    scores = importance_scores(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return draw(scores).select("doc_id", "n_features", "weight", "score", "rank")
