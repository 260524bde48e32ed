"""Removal of benchmark passages from training texts.

The test set's word n-grams go to every task as a sorted set of hashes; each document's words are
hashed in one pass, windows whose hash is in the set are candidates, and candidates are confirmed by
comparing the words themselves. A test item shorter than the window is one window of its own length.

A test set above ``max_bytes`` of text is searched in several passes over the documents, each with a
part that fits, so what is sent to the tasks never exceeds that bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import without_cuts
from quarry.llm.words import ALPHANUMERIC, find_words, pieces, shingle_hashes
from quarry.session import materialize
from quarry.sources import read_table

WINDOW = 10
MAX_BYTES = 16 << 20
_FILTER_BITS = 22


@dataclass
class _Windows:
    """Windows of one length: sorted hashes, and for each the test item and where its words stand in ``said``.

    ``said`` holds the words of all items, one space between them; all lengths share it.
    """

    size: int
    hashes: np.ndarray
    items: np.ndarray
    start: np.ndarray
    end: np.ndarray
    said: bytes

    @cached_property
    def present(self) -> np.ndarray:
        """Which beginnings of hashes occur; made where it is used, as it is larger than most test sets."""
        out = np.zeros(1 << _FILTER_BITS, bool)
        out[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return out


def _spell(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(start, end)).lower()


def _test_windows(texts: list[str], window: int) -> list[_Windows]:
    """The windows of numbered test items, by window length."""
    said, parts, number, length = [], [], 0, 0
    for start, stop, data, offsets in pieces(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC)
        counts, sizes = np.diff(words.first), words.end - words.start
        if len(sizes):
            said.append(_spell(data, words.start, words.end) + b" ")
        end = length + np.cumsum(sizes + 1) - 1
        begin, length = end - sizes, length + int((sizes + 1).sum())
        owner = np.repeat(np.arange(stop - start), counts)
        for size in np.unique(np.minimum(window, counts[counts > 0])):
            hashes = shingle_hashes(words.hashes, int(size))
            first = np.flatnonzero((owner[:len(hashes)] == owner[size - 1:]) & (np.minimum(window, counts)[owner[:len(hashes)]] == size))
            parts.append((int(size), hashes[first], owner[first] + number, begin[first], end[first + size - 1]))
        number += stop - start
    whole, out = b"".join(said), []
    for size in sorted({p[0] for p in parts}):
        hashes, items, begin, end = (np.concatenate(x) for x in list(zip(*[p for p in parts if p[0] == size]))[1:])
        order = np.argsort(hashes, kind="stable")
        out.append(_Windows(size, hashes[order], items[order], begin[order], end[order], whole))
    return out


def _search(column: pa.Array, windows: list[_Windows]) -> Iterator[tuple[int, list[int], set[int], np.ndarray, np.ndarray]]:
    """Per text: number of words, numbers of its hit words, items found, and all words' byte positions."""
    for start, stop, data, offsets in pieces(column):
        words = find_words(data, offsets, ALPHANUMERIC)
        owner = np.repeat(np.arange(stop - start), np.diff(words.first))
        hit = np.zeros(len(words.start) + 1, np.int64)
        items: dict[int, set[int]] = {}
        for test in windows:
            hashes = shingle_hashes(words.hashes, test.size)
            if not len(hashes):
                continue
            maybe = np.flatnonzero(test.present[hashes >> np.uint64(64 - _FILTER_BITS)]
                                   & (owner[:len(hashes)] == owner[test.size - 1:]))
            left = np.searchsorted(test.hashes, hashes[maybe], side="left")
            right = np.searchsorted(test.hashes, hashes[maybe], side="right")
            for at, low, high in zip(maybe[right > left], left[right > left], right[right > left]):
                said = _spell(data, words.start[at:at + test.size], words.end[at:at + test.size])
                same = [test.items[k] for k in range(low, high) if test.said[test.start[k]:test.end[k]] == said]
                if same:
                    items.setdefault(int(owner[at]), set()).update(int(x) for x in same)
                    hit[at] += 1
                    hit[at + test.size] -= 1
        covered = np.cumsum(hit[:-1]) > 0
        for i in range(stop - start):
            first, last = words.first[i], words.first[i + 1]
            yield (int(last - first), np.flatnonzero(covered[first:last]).tolist(), items.get(i, set()),
                   words.start[first:last] - offsets[i], words.end[first:last] - offsets[i])


def _parts(benchmark: DataFrame, max_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Test items (ids as text, texts) in runs of at most ``max_bytes``; one longer item is its own run."""
    ids: list[str] = []
    texts: list[str] = []
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("text is not null")
    for item, text in rows.toLocalIterator():
        size = len(text.encode())
        if texts and held + size > max_bytes:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(item)
        texts.append(text)
        held += size
    yield ids, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``docs`` with n_words, hit_words (numbers of the words inside test windows), cuts and items.

    ``docs`` has text, ``benchmark`` item_id and text. ``cuts`` are the byte ranges of runs of hit words and
    ``items`` the ids of the test items found, as text; an item without id counts as the empty string.
    Null texts have no words. Both tables may be empty and may repeat rows; every row of ``docs``
    gives one row. Columns of ``docs`` that have these names are replaced.
    """
    names = {"n_words": "long", "hit_words": "array<int>", "cuts": "array<struct<start:int,`end`:int>>", "items": "array<string>"}
    kept = [c for c in docs.columns if c not in names]
    out = docs.select(*kept, *[F.lit(None).cast(kind).alias(name) for name, kind in names.items()])
    for number, (ids, texts) in enumerate(_parts(benchmark, max_bytes)):
        if number:
            out = materialize(out)
        # Built once; a Python worker keeps them for all its tasks.
        shared = docs.sparkSession.sparkContext.broadcast(([i or "" for i in ids], _test_windows(texts, window)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, windows = shared.value
            for batch in batches:
                n_words, hits, cuts, found = [], [], [], []
                text = batch.column(batch.schema.get_field_index("text"))
                before = zip(batch.column(batch.num_columns - 3).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())
                for (had, have), (count, hit, seen, start, end) in zip(before, _search(text, windows)):
                    hit = sorted({*hit, *(had or [])})
                    n_words.append(count)
                    hits.append(hit)
                    at = np.array(hit, np.int64)
                    breaks = np.flatnonzero(np.diff(at) > 1)
                    firsts, lasts = np.append(at[:1], at[breaks + 1]), np.append(at[breaks], at[-1:])
                    cuts.append([{"start": int(start[a]), "end": int(end[b])} for a, b in zip(firsts, lasts)])
                    found.append(sorted({*(own[i] for i in seen), *(have or [])}))
                new = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                       pa.array(cuts, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                       pa.array(found, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *new], names=batch.schema.names)

        out = out.mapInArrow(run, out.schema)
    return out


def remove_contamination(docs: DataFrame, benchmark: DataFrame, most: float = 0.5, window: int = WINDOW) -> DataFrame:
    """``docs`` without benchmark passages: the passages are cut out, and documents of which more than
    the share ``most`` of the words are hit are dropped. Untouched documents stay as they are.

    An ``n_chars`` column, if there is one, follows the new text.
    """
    others = [name for name in docs.columns if name != "text"]
    packed = docs.select("text", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    found = find_contamination(packed, benchmark, window).filter(F.size("hit_words") <= most * F.col("n_words"))
    touched = F.size("cuts") > 0
    found = found.withColumn("text", without_cuts(F.col("text"), F.col("cuts")))
    columns = {name: F.col("others")[name] for name in others} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(touched, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*[columns[name].alias(name) for name in docs.columns])


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many words, how many inside benchmark passages, and which items they come from."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    items = F.array_join("items", ",")
    hits = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
