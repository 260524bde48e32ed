"""Passages that repeat across documents, by seeds that are extended both ways.

Every window of ``window`` words picks a seed: the run of about half as many words with the smallest
hash inside it, the rightmost of equal ones. Neighbouring windows mostly pick the same seed, so a text
has one seed per dozen words, and equal windows pick equal seeds wherever they stand. Extended both ways
over all windows that picked it, a seed becomes a segment.

Documents meet on their seeds. Equal segments are repeats as a whole, and only the document with the
smallest id needs to look further. Where a seed has different segments, as at the ends of a shared passage,
their windows are compared one by one. Both steps group rows and never pair them, so a passage
that a million documents share costs a million rows. Adjoining repeats merge into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import without_cuts
from quarry.llm.words import NON_SPACE, ByteClass, Words, find_words, mix, pieces, shingle_hashes
from quarry.session import fresh_work_path
from quarry.sources import read_table

WINDOW = 50
_EXACT = ByteClass(NON_SPACE.member, np.arange(256, dtype=np.uint8))
_LAST_ID = (1 << 63) - 1
_STEP = np.uint64(0xA0761D6478BD642F)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, the place of the smallest, the rightmost of equal ones."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        reach += step
    return best


@dataclass
class _Segments:
    """Segments of a run of texts: text, first window, number of windows, and hashes of seed and words."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    words: np.ndarray


def _span_hashes(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the words ``start`` to ``start + size``, by Horner's rule over all spans at once."""
    total = size.astype(np.uint64)
    for j in range(int(size.max(initial=0))):
        more = np.flatnonzero(size > j)
        total[more] = total[more] * _STEP + hashes[start[more] + j]
    return mix(total)


def _segments(found: Words, window: int) -> _Segments:
    """Cut the windows of each text into runs that share a seed."""
    gram = (window + 1) // 2
    counts = np.diff(found.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = shingle_hashes(found.hashes, gram)
    seed = _lowest(grams, window - gram + 1)
    whole = np.flatnonzero(owner[:len(seed)] == owner[window - 1:window - 1 + len(seed)]) if len(seed) else seed
    picked = seed[whole]
    begins = np.flatnonzero(np.diff(picked, prepend=-1) != 0)
    first, windows = whole[begins], np.diff(np.append(begins, len(whole)))
    return _Segments(owner[first], first - found.first[owner[first]], windows, grams[picked[begins]],
                     _span_hashes(found.hashes, first, windows + window - 1))


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written below the shared folder and read back: several times smaller than a checkpoint."""
    path = fresh_work_path(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """One row per text and segment of ``docs`` (doc, text_key, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in pieces(batch.column(2)):
                held = _segments(find_words(data, offsets, _EXACT), window)
                rows = pa.array(held.text + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(held.first.astype(np.int32)),
                     pa.array(held.windows.astype(np.int32)), _signed(held.seed), _signed(held.words)],
                    names=["doc", "text_key", "first", "windows", "seed", "segment"])

    return docs.select("doc", "text_key", "text").mapInArrow(run, "doc long, text_key long, first int, windows int, seed long, segment long")


def _window_rows(docs: DataFrame, segments: DataFrame, window: int) -> DataFrame:
    """One row per window of ``segments`` (doc, text_key, first, windows, seed, segment)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in pieces(batch.column(1)):
                found = find_words(data, offsets, _EXACT)
                grams = shingle_hashes(found.hashes, window)
                parts = batch.column(2).slice(start, stop - start)
                text = np.repeat(np.arange(stop - start), [len(x) for x in parts])
                cuts = parts.flatten()
                windows = cuts.field("windows").to_numpy()
                cut = np.repeat(np.arange(len(cuts)), windows)
                place = np.arange(len(cut)) - np.repeat(np.cumsum(windows) - windows, windows)
                at = found.first[text[cut]] + cuts.field("first").to_numpy()[cut] + place
                rows = pa.array(cut)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[cut] + start)), cuts.field("seed").take(rows), cuts.field("segment").take(rows),
                     pa.array(place.astype(np.int32)), _signed(grams[at])], names=["doc", "seed", "segment", "place", "words"])

    cuts = segments.groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "windows", "seed", "segment")).alias("cuts"))
    # All columns of ``docs`` come along, so that this join and the last one share one shuffle of the texts.
    return (docs.join(cuts, ["doc", "text_key"]).select("doc", "text", "cuts", "others")
            .mapInArrow(run, "doc long, seed long, segment long, place int, words long"))


def _repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc, text_key and ``runs`` (first window, number of windows) that also start in a smaller doc."""
    seeds = _stored(_seeds(docs, window))
    # Most seeds stand in one document only and can't be part of a repeat.
    shared = seeds.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).filter("low < high")
    seeds = _stored(seeds.join(shared.select("seed"), "seed"))
    # The functions by ``doc`` see the same rows in the same order, so they tell of one place.
    segments = _stored(seeds.groupBy("seed", "segment").agg(
        F.min("doc").alias("doc"), F.max("doc").alias("last"), F.min_by("text_key", "doc").alias("text_key"),
        F.min_by("first", "doc").alias("first"), F.min("windows").alias("windows")))
    varied = segments.groupBy("seed").agg(F.min("segment").alias("low"), F.max("segment").alias("high")).filter("low <> high")
    windows = _window_rows(docs, segments.join(varied.select("seed"), "seed"), window)
    earliest = windows.groupBy("seed", "words").agg(F.min("doc").alias("least"), F.max("doc").alias("last")).filter("least < last")
    partly = (windows.join(earliest.select("seed", "words", "least"), ["seed", "words"]).filter("least < doc")
              .groupBy("seed", "segment").agg(F.collect_set("place").alias("places")))
    known = segments.join(partly, ["seed", "segment"], "left").filter("doc < last or places is not null")
    met = seeds.join(known.select("seed", "segment", F.col("doc").alias("least"), "places"), ["seed", "segment"])
    some = F.transform("places", lambda p: F.struct((F.col("first") + p).alias("first"), F.lit(1).alias("windows")))
    runs = F.when(F.col("doc") > F.col("least"), F.array(F.struct("first", "windows"))).otherwise(some)
    return met.select("doc", "text_key", runs.alias("runs")).filter("runs is not null").groupBy("doc", "text_key").agg(
        F.flatten(F.collect_list("runs")).alias("runs"))


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where each text repeats passages of at least ``window`` words from documents with smaller ids.

    Returns ``text``, ``others`` (all other columns of ``docs`` as a struct), ``n_words``, ``repeats`` (maximal runs of repeated
    words by number, end exclusive) and ``cuts`` (the same runs as byte ranges of the text). Words are what
    stands between white space, unchanged. ``docs`` has doc_id and text. Null and short texts repeat nothing. Rows with equal
    doc_id don't repeat each other; rows without one come after all others. An empty table stays empty.
    """
    others = F.struct(*[name for name in docs.columns if name != "text"])
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("string").alias("text"), others.alias("others"))
    runs = _repeated_windows(keyed, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, repeats, cuts = [], [], []
            for start, stop, data, offsets in pieces(batch.column(0)):
                found = find_words(data, offsets, _EXACT)
                for i, part in enumerate(batch.column(2).slice(start, stop - start)):
                    low, high = found.first[i], found.first[i + 1]
                    counts.append(int(high - low))
                    edge = np.zeros(high - low + 2, np.int64)
                    if part.is_valid:
                        first, windows = (part.values.field(name).to_numpy() for name in ("first", "windows"))
                        np.add.at(edge, first + 1, 1)
                        np.add.at(edge, first + windows + window, -1)
                    turns = np.diff((np.cumsum(edge) > 0).astype(np.int8))
                    begin, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
                    repeats.append([{"start": int(a), "end": int(b)} for a, b in zip(begin, end)])
                    cuts.append([{"start": int(found.start[low + a] - offsets[i]), "end": int(found.end[low + b - 1] - offsets[i])}
                                 for a, b in zip(begin, end)])
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(repeats, spans), pa.array(cuts, spans)],
                                             names=["text", "others", "n_words", "repeats", "cuts"])

    joined = keyed.join(runs, ["doc", "text_key"], "left").select("text", "others", "runs")
    spans = F.array().cast("array<struct<start:int,`end`:int>>")
    schema = joined.select("text", "others", F.lit(0).cast("long").alias("n_words"), spans.alias("repeats"), spans.alias("cuts")).schema
    return joined.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs``, all columns, with repeated passages cut out of ``text`` (see ``find_repeats``)."""
    found = find_repeats(docs, window)
    text = without_cuts(F.col("text"), F.col("cuts"))
    return found.select(*[(text if name == "text" else F.col("others")[name]).alias(name) for name in docs.columns])


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words in passages of 50 or more repeated from earlier documents, and a digest of the rest."""
    found = find_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    left = without_cuts(F.coalesce("text", F.lit("")), F.col("cuts"))
    plain = F.btrim(F.regexp_replace(left, r"[\x20\x09-\x0D]+", " "))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("others.doc_id", "n_words", removed.alias("n_removed"), F.sha2(plain, 256).alias("kept_sha256"))
