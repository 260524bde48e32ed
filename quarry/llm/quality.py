"""A quality classifier from rules that nobody has to label for.

Several heuristic labellers look at each text and vote junk, clean or nothing. They overlap and err.
Expectation-maximisation over the counts of all vote patterns estimates how each labeller votes on
junk and on clean texts, without any labelled text, and turns every pattern into a probability. Those
probabilities are the training labels of a hashed linear scorer, which then judges all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashed_text import TextFeatures, repeated_words, sample_features, softmax, train_linear
from quarry.llm.words import NON_SPACE, find_words, pieces
from quarry.sources import read_table

#: Different texts that the scorer is fitted on at most (about).
TRAINING_ROWS = 4000
REJECT = 0.5
#: Labellers: a value from which on they vote junk, and one up to which they vote clean.
LABELLERS = {"symbols": (0.08, 0.01), "capitals": (0.35, 0.12), "cells": (0.12, 0.0), "repeats": (0.2, 0.03),
             "odd_endings": (0.35, 0.05), "few_words": (0.7, 0.45)}


def _byte_kinds() -> np.ndarray:
    """Letters, digits and white space by kind; every other ASCII character stands for itself."""
    kinds = np.arange(256, dtype=np.uint8)
    kinds[128:] = ord("a")
    kinds[[b for b in range(128) if chr(b).islower()]] = ord("a")
    kinds[[b for b in range(128) if chr(b).isupper()]] = ord("A")
    kinds[48:58] = ord("0")
    kinds[[9, 10, 11, 12, 13]] = 32
    return kinds


FEATURES = TextFeatures(_byte_kinds(), bits=10, repeats=True)


def text_measures(column: pa.Array) -> np.ndarray:
    """The labellers' values (texts x labellers); texts without words have zeros."""
    out = np.zeros((len(column), len(LABELLERS)))
    kinds = FEATURES.normal
    for start, stop, data, offsets in pieces(column):
        words = find_words(data, offsets, NON_SPACE)
        kind = kinds[data]

        def share(mask: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
            top, base = (np.concatenate([[0], np.cumsum(m)]) for m in (mask, of))
            return (top[at[1:]] - top[at[:-1]]) / np.maximum(1, base[at[1:]] - base[at[:-1]])
        letters = (kind == ord("a")) | (kind == ord("A"))
        symbols = np.isin(kind, np.frombuffer(b"#$%&*<>=^~{}[]\\|_`", np.uint8))
        lengths = words.end - words.start
        last, before = kind[words.end - 1], kind[np.maximum(words.end - 2, 0)]
        alone = (lengths == 1) & ~letters[words.start]
        plain = np.isin(last, np.frombuffer(b"aA0", np.uint8)) | (np.isin(before, np.frombuffer(b"aA0", np.uint8)) & (lengths > 1))
        every = np.ones(len(lengths), bool)
        distinct = np.ones(stop - start)
        for i in range(stop - start):
            own = words.hashes[words.first[i]:words.first[i + 1]]
            if len(own) >= 20:
                # In runs of a hundred words, so that long texts are measured like short ones.
                runs = np.arange(len(own)) // 100
                distinct[i] = len(np.unique(own ^ (runs.astype(np.uint64) << np.uint64(40)))) / len(own)
        out[start:stop] = np.stack([
            share(symbols, kind != 32, offsets), share(kind == ord("A"), letters, offsets), share(alone, every, words.first),
            repeated_words(data, offsets), share(~plain, every, words.first), 1 - distinct], axis=1)
    return out


def votes(column: pa.Array) -> np.ndarray:
    """1 for junk, 0 for clean, 2 for no opinion (texts x labellers)."""
    measures = text_measures(column)
    junk, clean = np.array(list(LABELLERS.values())).T
    return np.where(measures >= junk, 1, np.where(measures <= clean, 0, 2))


@dataclass
class LabelModel:
    """How often each class occurs, and how each labeller votes on it (class x labeller x vote)."""

    share: np.ndarray
    rates: np.ndarray

    def junk(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are junk."""
        picked = self.rates[:, np.arange(patterns.shape[1]), patterns]
        return softmax((np.log(picked).sum(axis=2) + np.log(self.share)[:, None]).T)[:, 1]


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many texts have each.

    It starts from the belief that clean texts seldom get a junk vote, which also names the classes.
    """
    labellers = patterns.shape[1]
    rates = np.tile(np.array([[0.9, 0.01, 0.09], [0.4, 0.4, 0.2]])[:, None, :], (1, labellers, 1))
    model = LabelModel(np.array([0.8, 0.2]), rates)
    seen = np.stack([patterns == v for v in range(3)], axis=2)
    for _ in range(rounds):
        junk = model.junk(patterns)
        weight = np.stack([(1 - junk) * counts, junk * counts])
        rates = np.einsum("cp,plv->clv", weight, seen) + np.array([0.5, 0.05, 0.2])
        model = LabelModel((weight.sum(axis=1) + 1) / (counts.sum() + 2), rates / rates.sum(axis=2, keepdims=True))
    return model


@dataclass
class QualityModel:
    labels: LabelModel
    weights: np.ndarray
    bias: np.ndarray


def train_quality(docs: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the label model on the votes over all of ``docs`` (text) and the scorer on about ``rows`` of them."""
    power = 3 ** np.arange(len(LABELLERS))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(votes(batch.column(0)) @ power)], names=["pattern"])

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.mapInArrow(vote, "pattern long").groupBy("pattern").count().collect()  # at most 3 ** labellers rows
    patterns = np.array([r["pattern"] for r in found], np.int64).reshape(-1, 1) // power % 3
    model = fit_label_model(patterns, np.array([r["count"] for r in found], float))
    matrix, voted, counts = sample_features(texts, lambda column: pa.array(votes(column) @ power), "long", FEATURES, rows)
    if not voted:
        return QualityModel(model, np.zeros((2, FEATURES.size), np.float32), np.zeros(2))
    junk = model.junk(np.array(voted).reshape(-1, 1) // power % 3)
    weights, bias = train_linear(matrix, np.stack([1 - junk, junk], axis=1), counts)
    return QualityModel(model, weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``junk``, the probability that the text is junk; an existing column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    own = docs.drop("junk")
    names = own.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            junk = softmax(FEATURES.scores(batch.column(place), weights, bias))[:, 1] if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(junk)], names=[*names, "junk"])

    return own.mapInArrow(run, own.select("*", F.lit(0.0).alias("junk")).schema)


def keep_good_texts(docs: DataFrame, reject: float = REJECT) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not junk. Null and empty texts count as clean."""
    others = [name for name in docs.columns if name != "text"]
    packed = docs.select("text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    good = score_quality(packed, train_quality(docs)).filter(F.col("junk") < reject)
    return good.select(*[(F.col("text") if name == "text" else F.col("others")[name]).alias(name) for name in docs.columns])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's junk probability, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality(docs)).select("doc_id", "junk", (F.col("junk") < REJECT).alias("kept"))
