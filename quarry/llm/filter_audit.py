"""What filters remove from each other: an audit kept up to date as files arrive.

Every text gets a mask of the filters it fails. Four of them look at the text alone; the fifth marks
texts that a document with a smaller id has too, so its answer can change when more files arrive. A stream
keeps, for every distinct text, the rows with the smallest id so far. When a smaller id comes, the earlier rows' masks
are taken back from the counters and entered anew. Counters per part, mask and label are all
that the report needs: any order of the filters can be played through on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import ceil, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.llm.words import NON_SPACE, ByteClass, find_words, pieces
from quarry.session import fresh_work_path
from quarry.sources import read_table
from quarry.sources.tables import table_path

#: A: few words, B: repeated words, C: capitals, D: symbols, E: text of an earlier document. Each has a bit of the mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Groups that the texts' state is kept in. Every micro-batch rewrites the groups it touches.
STATE_GROUPS = 512
#: Micro-batches that the files at hand are dealt to.
BATCHES = 4
_LAST_ID = (1 << 63) - 1
_EXACT = ByteClass(NON_SPACE.member, np.arange(256, dtype=np.uint8))
_COUNTS = ["part", "good", "toxic", "mask"]
_TEXT = ["key", "key_too"]


def text_masks(column: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    out = np.zeros(len(column), np.int64)
    symbols = np.isin(np.arange(256), list(b"#$%&*|"))
    for start, stop, data, offsets in pieces(column):
        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

        words = find_words(data, offsets, _EXACT)
        n = np.diff(words.first)
        # The text's number above the word's hash, so one sort brings equal words of a text together.
        bits = np.uint64((stop - start).bit_length())
        owner = np.repeat(np.arange(stop - start, dtype=np.uint64), n)
        keys = np.sort((owner << (np.uint64(64) - bits)) | (words.hashes >> bits))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        distinct = np.bincount((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=stop - start)
        capitals, characters = count((data >= 65) & (data <= 90)), np.diff(offsets) - count((data & 0xC0) == 0x80)
        fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * characters, count(symbols[data]) > 0]
        out[start:stop] = sum(f.astype(np.int64) << bit for bit, f in enumerate(fails))
    return out


def _measured(docs: DataFrame, part: str) -> DataFrame:
    """doc, part, mask of A to D, and the 128-bit key of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(text_masks(batch.column(0)))], names=["doc", "part", *_TEXT, "mask"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("key"),
                       F.xxhash64(F.lit(1), text).alias("key_too"))
    return rows.mapInArrow(run, "doc long, part string, key long, key_too long, mask long")


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text, part and label of each batch: rows in all, the smallest doc, and rows that have it."""
    by = [*_TEXT, *_COUNTS]
    for rows in frames:
        least = rows["doc"] == rows.groupby(by)["doc"].transform("min")
        yield rows.assign(least=least.astype("int64"), rows=1).groupby(by, as_index=False).agg({"doc": "min", "least": "sum", "rows": "sum"})


def _update(_: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Counter changes that new rows of a state group bring, retractions included."""
    new = pd.concat(list(frames), ignore_index=True)
    columns = [*_TEXT, *_COUNTS, "doc", "least"]
    held = pa.ipc.open_stream(state.get[0]).read_all().to_pandas() if state.exists else new.iloc[:0][columns]
    both = pd.concat([held, new[columns]], ignore_index=True)
    first = both["doc"] == both.groupby(_TEXT)["doc"].transform("min")
    was = np.arange(len(both)) < len(held)
    # Rows count as copies unless they hold their text's smallest id.
    turned = both[first != was]
    turned = turned.assign(n=np.where(first[first != was], turned["least"], -turned["least"]))
    changes = pd.concat([new.assign(mask=new["mask"] | COPY, n=new["rows"]), turned, turned.assign(mask=turned["mask"] | COPY, n=-turned["n"])])
    table = pa.Table.from_pandas(both[first], preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(_COUNTS, as_index=False)["n"].sum()


def update_counters(spark: SparkSession, path: str, labels: DataFrame, root: str, part: str = "source",
                    batches: int = BATCHES, groups: int = STATE_GROUPS) -> DataFrame:
    """Count the documents below ``path`` that earlier calls with the same ``root`` have not seen, and return all counters.

    ``path`` is a Parquet file or folder with doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic.
    The result has part, good and toxic (0 or 1), mask and n. Null texts and parts count as empty. Rows with equal
    doc_id aren't copies of each other; rows without one come after all others. ``root`` must be new or
    from an earlier call, in a folder that every executor reaches; ``groups`` can't change between calls.
    """
    stored = spark.read.parquet(path)
    files = max(1, ceil(len(stored.inputFiles()) / batches))
    # As a pattern, the path may name a single file as well as a folder.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    docs = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", files).parquet(pattern)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = _measured(docs, part).join(known, "doc", "left").fillna(0, ["good", "toxic"])
    kinds = "part string, good long, toxic long, mask long"
    combined = rows.select("doc", *_TEXT, *_COUNTS).mapInPandas(_combined, f"key long, key_too long, {kinds}, doc long, least long, rows long")
    changes = (combined.withColumn("group", F.pmod("key", F.lit(groups))).groupBy("group")
               .applyInPandasWithState(_update, f"{kinds}, n long", "texts binary", "update", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, number: int) -> None:
        # A batch that runs again after a failure replaces its own folder.
        batch.groupBy(_COUNTS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{root}/counters/batch={number}")

    stream = changes.writeStream.outputMode("update").option("checkpointLocation", f"{root}/checkpoint")
    stream.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(f"{kinds}, n long").parquet(f"{root}/counters").groupBy(_COUNTS).agg(F.sum("n").alias("n")).filter("n <> 0")


def _steps() -> Column:
    """All orders of the filters, one struct per order and step."""
    found = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            found.append(F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(step).alias("step"), F.lit(bit).alias("bit"),
                                  F.lit(before).alias("before")))
            before |= bit
    return F.array(*found)


def filter_interactions(counters: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps, removes, and would remove again.

    ``counters`` comes from ``update_counters``. ``shapley`` is the filter's removals summed over all orders:
    among the filters that a document fails, each comes first in an equal number of orders.
    """
    rows = counters.select("part", "good", "toxic", "mask", "n", F.explode(_steps()).alias("at")).select("*", "at.*")
    fails, gone = F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    share = F.lit(factorial(len(FILTERS))) / F.bit_count("mask")

    def total(when: Column, weight: Column | None = None) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("n") if weight is None else (F.col("n") * weight).cast("long"))), F.lit(0))

    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"), total(fails, share).alias("shapley"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five filters interact on all ``documents`` of each source, in every order."""
    counters = update_counters(spark, table_path(sf_dir, "documents"), read_table(spark, sf_dir, "labels"), fresh_work_path(spark, "filter_audit"))
    return filter_interactions(counters)
