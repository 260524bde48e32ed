"""A toxicity classifier on subword bags.

Every word is a bag of character n-grams, each with an embedding; the average goes through a linear
softmax. Embeddings and softmax are trained together, so a misspelt or inflected insult that was never
seen shares most of its n-grams with those that were. A text is as toxic as its most toxic word:
during training the words of a text share its label in proportion to how toxic they look so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, find_words, mix, pieces
from quarry.session import materialize
from quarry.sources import read_table

BITS = 17
SIZES = (3, 4, 5)
DIMENSIONS = 4
#: Labelled rows of each class that training uses at most (about).
TRAINING_ROWS = 2000
THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """One number per n-gram bucket (its embedding seen through the softmax), and the bias."""

    values: np.ndarray
    bias: float


def subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every n-gram of the given words, with marks at their edges."""
    sizes = end - start + 2
    first = np.cumsum(sizes) - sizes
    framed = np.full(int(sizes.sum()), 1, np.uint64)
    inner = np.repeat(start - first - 1, sizes - 2) + np.flatnonzero(_inside(sizes, first))
    framed[_inside(sizes, first)] = ALPHANUMERIC.normal[data[inner]]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    owners, buckets = [], []
    for size in SIZES:
        count = len(framed) - size + 1
        if count <= 0:
            break
        code = np.full(count, size, np.uint64)
        for j in range(size):
            code = (code << np.uint64(8)) | framed[j:j + count]
        whole = owner[:count] == owner[size - 1:]
        owners.append(owner[:count][whole])
        buckets.append((mix(code[whole]) >> np.uint64(64 - BITS)).astype(np.int64))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(buckets)


def _inside(sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
    inside = np.ones(int(sizes.sum()), bool)
    inside[first] = False
    inside[first + sizes - 1] = False
    return inside


def train_toxicity(texts: list[str], toxic: np.ndarray, steps: int = 160, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax on whole texts and their labels (0 or 1)."""
    if not len(texts) or toxic.min() == toxic.max():
        share = float(np.mean(toxic)) if len(texts) else 0.0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    data, offsets = np.frombuffer("\n".join(texts).encode(), np.uint8), np.cumsum([0] + [len(t.encode()) + 1 for t in texts])
    offsets[-1] = len(data)
    words = find_words(data, offsets, ALPHANUMERIC)
    _, example, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = np.unique(text * np.int64(len(example)) + number)
    text, word = pairs // len(example), pairs % len(example)
    owner, bucket = subwords(data, words.start[example], words.end[example])
    size = np.maximum(1, np.bincount(owner, minlength=len(example)))
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    output = random.normal(0, 1, DIMENSIONS)
    bias = -1.0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (table, output, np.zeros(1))]
    weight = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    for step in range(1, steps + 1):
        bags = np.stack([np.bincount(owner, table[bucket, k], len(example)) for k in range(DIMENSIONS)], axis=1) / size[:, None]
        evidence = bags @ output
        # Attention of each text to its words, sharper with every step.
        heat = min(6.0, 0.5 + 8 * step / steps) * evidence[word]
        heat = np.exp(heat - np.repeat(np.maximum.reduceat(heat, begin), np.diff(np.append(begin, len(text)))))
        heat /= np.repeat(np.add.reduceat(heat, begin), np.diff(np.append(begin, len(text))))
        total = np.bincount(text, heat * evidence[word], len(texts)) + bias
        gap = weight * (1 / (1 + np.exp(-total)) - toxic)
        pull = np.bincount(word, heat * gap[text], len(example)) / size
        slopes = [np.outer(np.bincount(bucket, pull[owner], 1 << BITS), output) + 1e-7 * table,
                  bags.T @ (pull * size) + 1e-4 * output, np.array([gap.sum()])]
        moved = []
        for slope, moment in zip(slopes, moments):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * slope ** 2
            moved.append(0.05 * moment[0] / (1 - 0.9 ** step) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-9))
        table -= moved[0]
        output -= moved[1]
        bias -= float(moved[2][0])
    return ToxicityModel((table @ output).astype(np.float32), bias)


def text_scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; texts without words get what the bias alone says."""
    out = np.full(len(column), model.bias)
    for start, stop, data, offsets in pieces(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        if not len(words.hashes):
            continue
        _, example, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        owner, bucket = subwords(data, words.start[example], words.end[example])
        evidence = np.bincount(owner, model.values[bucket], len(example)) / np.maximum(1, np.bincount(owner, minlength=len(example)))
        held = np.flatnonzero(np.diff(words.first))
        out[start + held] += np.maximum.reduceat(evidence[number], words.first[held])
    return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on rows of ``docs`` (doc_id, text) that have a 0/1 ``toxic`` in ``labels`` (doc_id) and are ``usable``.

    About ``rows`` rows of each class are taken, by a hash of doc_id, each with its different words only.
    """
    known = labels.filter(usable & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    unit = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("toxic") == 1, min(1.0, rows / max(1, counts.get(1, 0)))).otherwise(min(1.0, rows / max(1, counts.get(0, 0))))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)))
    # At most about ``rows`` ids of each class, so every task can have them and no text is shuffled.
    chosen = materialize(known.filter(unit < share))
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null")
             .select("doc_id", F.array_join(words, " ").alias("words"), "toxic").collect())
    found = sorted(found, key=lambda r: (r["doc_id"], r["words"]))
    return train_toxicity([r["words"] for r in found], np.array([r["toxic"] for r in found], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and ``score`` for every row of ``docs`` (doc_id, text). Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(batch.column(1), shared.value))], names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    return rows.mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a third of the labels, chosen by doc_id, is held out of training."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scores = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
