"""Linear text classifiers over hashed character trigrams.

A text's features are the shares of its byte trigrams in hashed buckets, shrunk for short texts, which
say little; so a class score is about the mean of one looked-up weight per position: scoring is a few array operations over a whole Arrow batch.
Training needs only the feature rows of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import NON_SPACE, find_words, pieces


#: Trigrams without evidence that every text is taken to have besides its own.
SHRINK = 60


@dataclass(frozen=True)
class TextFeatures:
    """``normal`` maps bytes to what trigrams are made of; ``repeats`` adds the share of repeated words."""

    normal: np.ndarray
    bits: int = 12
    repeats: bool = False

    @property
    def size(self) -> int:
        return (1 << self.bits) + self.repeats

    def buckets(self, data: np.ndarray) -> np.ndarray:
        """The bucket of the trigram that begins at each byte."""
        value = self.normal[data].astype(np.uint32)
        code = value[:-2] | (value[1:-1] << np.uint32(8)) | (value[2:] << np.uint32(16))
        return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)

    def rows(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The feature vector of each text; texts of under three bytes have zeros."""
        for start, stop, data, offsets in pieces(column):
            found = self.buckets(data) if len(data) > 2 else np.zeros(0, np.uint32)
            again = repeated_words(data, offsets) if self.repeats else None
            for i in range(stop - start):
                part = found[offsets[i]:max(offsets[i], offsets[i + 1] - 2)]
                row = np.bincount(part, minlength=self.size).astype(np.float32) / (SHRINK + len(part))
                if again is not None:
                    row[-1] = again[i]
                yield row

    def scores(self, column: pa.Array, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        """Class scores (texts x classes) for ``weights`` (classes x features)."""
        out = np.zeros((len(column), len(bias)), np.float64) + bias
        for start, stop, data, offsets in pieces(column):
            if len(data) > 2:
                found = self.buckets(data)
                first = np.minimum(offsets[:-1], len(found))
                last = np.minimum(np.maximum(offsets[:-1], offsets[1:] - 2), len(found))
                for k, table in enumerate(weights):
                    total = np.concatenate([[0.0], np.cumsum(table[found], dtype=np.float64)])
                    out[start:stop, k] += (total[last] - total[first]) / (SHRINK + np.maximum(0, last - first))
            if self.repeats:
                out[start:stop] += repeated_words(data, offsets)[:, None] * weights[:, -1]
        return out


def repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the share of words that equal the word before."""
    words = find_words(data, offsets, NON_SPACE)
    same = np.zeros(len(words.hashes) + 1, np.int64)
    same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])[:max(0, len(same) - 2)]
    first, last = words.first[:-1], words.first[1:]
    inner = np.minimum(first + 1, last)
    return (same[last] - same[inner]) / np.maximum(1, last - first)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_linear(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 300, rate: float = 0.05,
                 decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression on soft ``labels`` (rows x classes) by Adam: weights (classes x features) and bias.

    ``counts`` says how often each row stands for.
    """
    part = (counts / counts.sum()).astype(np.float32)[:, None]
    scale = 1 / (rows.std(axis=0) + 0.002)
    x = (rows * scale).astype(np.float32)
    classes = labels.shape[1]
    held = np.zeros((x.shape[1] + 1, classes), np.float32)
    labels = labels.astype(np.float32)
    mean, square = np.zeros_like(held), np.zeros_like(held)
    for step in range(1, steps + 1):
        gap = (softmax(x @ held[:-1] + held[-1]) - labels) * part
        slope = np.vstack([x.T @ gap + decay * held[:-1], gap.sum(axis=0)])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        held -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return (held[:-1] * scale[:, None]).T.astype(np.float32), held[-1]


def text_unit() -> Column:
    """A number from 0 up to 1 that depends on ``text`` alone."""
    return F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_features(docs: DataFrame, label: str | Callable[[pa.Array], pa.Array], kind: str, features: TextFeatures,
                    most: int | None) -> tuple[np.ndarray, list, np.ndarray]:
    """Feature rows, labels and counts of about ``most`` texts of ``docs``, chosen by a hash of the text; of all without ``most``.

    Equal texts with equal labels are one row with their number as its count, so copies take no room.
    ``label`` names a column or computes the labels from the texts; ``kind`` is its SQL type.
    """
    chosen = docs if most is None else docs.filter(text_unit() < min(1.0, most / max(1, docs.count())))
    columns = ["text", label] if isinstance(label, str) else ["text"]
    chosen = chosen.groupBy(*columns).agg(F.count("*").alias("_count"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.astype(np.float16).tobytes() for r in features.rows(batch.column(0))]
            labels = batch.column(1) if isinstance(label, str) else label(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), labels, batch.column(batch.num_columns - 1)],
                                             names=["row", "label", "n"])

    found = sorted(chosen.mapInArrow(run, f"row binary, label {kind}, n long").collect(), key=lambda r: (bytes(r["row"]), r["label"]))
    matrix = np.frombuffer(b"".join(r["row"] for r in found), np.float16).reshape(-1, features.size).astype(np.float32)
    return matrix, [r["label"] for r in found], np.array([r["n"] for r in found], float)
