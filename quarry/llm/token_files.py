"""Token ids of a corpus in a compact block format.

Ids are written with one canonical Huffman code whose lengths come from the global id counts and are
limited to ``MAX_BITS``, so a table of 2**MAX_BITS entries decodes any id in one step. Files hold
independent blocks in document order: a block carries its codes, the bit offset of every
``SEGMENT``-th id, and its documents with their lengths. Because each checkpoint can be decoded by
itself, a reader steps through all segments of a block side by side.

The files are Parquet tables, one row per block, written by Spark's committer so that a lost executor
leaves no half-written file behind. ``<path>/code`` holds the code lengths, ``<path>/blocks`` the blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import NON_SPACE, find_words, pieces
from quarry.session import fresh_work_path
from quarry.sources import read_table

END_ID = 1
MAX_BITS = 20
SEGMENT = 128
BLOCK_IDS = 1 << 18


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Length-limited Huffman code lengths (package-merge); ids that never occur get length 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} different ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels: list[np.ndarray] = []
    packages = np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        merged = merged[by_weight]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2][:len(merged) // 2]
    take = 2 * len(weights) - 2
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; each starts right after the one before."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    limit = int(lengths.max(initial=0))
    spans = np.left_shift(np.int64(1), limit - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = np.right_shift(np.cumsum(spans) - spans, limit - lengths[order])
    return codes


def pack_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as one bit string, and the bit offset of every segment."""
    size = lengths[ids]
    at = np.cumsum(size) - size
    total = int(at[-1] + size[-1]) if len(ids) else 0
    words = np.zeros(total // 32 + 2, np.uint64)
    # A code of up to 32 bits touches at most two neighbouring 32-bit words.
    value = codes[ids].astype(np.uint64) << (np.uint64(64) - size.astype(np.uint64) - (at % 32).astype(np.uint64))
    for part, shift in ((value >> np.uint64(32), 0), (value & np.uint64(0xFFFFFFFF), 1)):
        place = at // 32 + shift
        edge = np.flatnonzero(np.diff(place, prepend=-1))
        if len(edge):
            words[place[edge]] += np.add.reduceat(part, edge)
    return words.astype(">u4").tobytes()[:(total + 7) // 8], at[::SEGMENT]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every value of the next ``bits`` bits: the id it starts with and that id's code length."""
    bits = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.left_shift(np.int64(1), bits - lengths[order])
    ids = np.zeros(1 << bits, np.uint32)
    sizes = np.ones(1 << bits, np.uint8)
    ids[:spans.sum()] = np.repeat(order, spans)
    sizes[:spans.sum()] = np.repeat(lengths[order], spans)
    return ids, sizes, bits


def unpack_ids(data: bytes, offsets: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ``count`` ids of a block; every segment is read from its own bit offset."""
    ids, sizes, bits = table
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    out = np.zeros((SEGMENT, len(offsets)), np.uint32)
    at, last = offsets.astype(np.int64), len(window) - 1
    for step in range(SEGMENT):
        here = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - bits)
        out[step] = ids[here]
        at = at + sizes[here]
    return out.T.reshape(-1)[:count]


class WordIds:
    """Token ids of words met before, found by word hash.

    A Python worker keeps one store for all its texts, so a word is encoded once and not again with every
    batch. A store that has grown to ``limit`` words starts afresh, which bounds its memory.
    """

    def __init__(self, tokenizer, limit: int = 1 << 20):
        self.tokenizer, self.limit = tokenizer, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.first, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat, length = [np.zeros(0, np.uint32)], np.zeros(len(words), np.int64)
        for at in range(0, len(words), 8192):
            each = [e.ids for e in self.tokenizer.encode_batch_fast(words[at:at + 8192], add_special_tokens=False)]
            length[at:at + len(each)] = list(map(len, each))
            flat.append(np.fromiter(chain.from_iterable(each), np.uint32))
        return np.concatenate(flat), length

    def find(self, hashes: np.ndarray, lasting: np.ndarray, word) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it each of the distinct sorted ``hashes`` begins and how many ids it has.

        ``word(i)`` gives the text behind a hash; those not ``lasting`` are forgotten after the call.
        """
        if len(self.hashes) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = (self.hashes[at[inside]] == hashes[inside]) & lasting[inside]
        new = np.flatnonzero(~known)
        ids, size = self._encode([word(i) for i in new.tolist()])
        first, length = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
        first[known], length[known] = self.first[at[known]], self.length[at[known]]
        first[new], length[new] = len(self.ids) + np.cumsum(size) - size, size
        self.ids = np.concatenate([self.ids, ids])
        kept = new[lasting[new]]
        self.hashes = np.insert(self.hashes, at[kept], hashes[kept])
        self.first = np.insert(self.first, at[kept], first[kept])
        self.length = np.insert(self.length, at[kept], length[kept])
        return self.ids, first, length


def encode_texts(column: pa.Array, known: WordIds) -> Iterator[np.ndarray]:
    """Token ids of each text, equal to encoding it whole.

    For tokenizers that lower the case, split on white space and drop it: each different word is encoded
    once, which is most of the work on natural text.
    """
    for start, stop, data, offsets in pieces(column):
        found = find_words(data, offsets, NON_SPACE)
        # Names of special tokens count in their exact case, so words that may hold one stand for themselves.
        marks = np.concatenate([[0], np.cumsum(data == ord("<"))])
        plain = marks[found.end] == marks[found.start]
        special = np.flatnonzero(~plain)
        found.hashes[special] = special
        hashes, example, picked = np.unique(found.hashes, return_index=True, return_inverse=True)
        begin, end = found.start[example], found.end[example]
        pool, first, length = known.find(hashes, plain[example], lambda i: data[begin[i]:end[i]].tobytes().decode())
        count = length[picked]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.repeat(first[picked] - total[:-1], count) + np.arange(total[-1])]
        for i in range(stop - start):
            yield ids[total[found.first[i]]:total[found.first[i + 1]]]


#: The word store of this Python worker, by the checksum of the tokenizer's text.
_known_words: dict[int, WordIds] = {}


def _words_of(tokenizer_text: str) -> WordIds:
    key = zlib.crc32(tokenizer_text.encode())
    if key not in _known_words:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _known_words.clear()
        _known_words[key] = WordIds(Tokenizer.from_str(tokenizer_text))
    return _known_words[key]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids, in ascending doc_id order, below ``path``.

    ``end_id`` closes each document. Null and empty texts are just the end id. Rows with equal doc_id
    follow each other; rows without doc_id come first. ``path`` must not exist yet. Executors read the
    tokenizer from the text of ``tokenizer_file``, which only the driver needs to see.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _words_of(shared.value)
        for batch in batches:
            sizes, coded = [], []
            for ids in encode_texts(batch.column(1), known):
                ids = np.append(ids, np.uint32(end_id))
                sizes.append(len(ids))
                coded.append(ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(coded, pa.binary())],
                                             names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(tokenise, "doc_id long, n_tokens long, ids binary").write.parquet(f"{path}/ids")
    coded = spark.read.parquet(f"{path}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _stored_ids(batch.column(0), batch.column(1)):
                here = np.bincount(ids, minlength=len(total))
                here[:len(total)] += total
                total = here
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "count"])

    counts = coded.select("n_tokens", "ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    seen = counts.toPandas()  # one row per vocabulary entry at most
    table = np.zeros(int(seen["id"].max()) + 1 if len(seen) else 1, np.int64)
    table[seen["id"].to_numpy(np.int64)] = seen["count"].to_numpy(np.int64)
    lengths = code_lengths(table)
    spark.createDataFrame([(MAX_BITS, end_id, lengths.astype("u1").tobytes())], "max_bits int, end_id int, lengths binary") \
        .coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sizes = code.value
        number, held, rows = 0, 0, []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in rows]).astype(np.int64)
            data, offsets = pack_ids(ids, codes, sizes)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([[d for d, _ in rows]], pa.list_(pa.int64())),
                 pa.array([[len(x) for _, x in rows]], pa.list_(pa.int64())), pa.array([offsets.tolist()], pa.list_(pa.int64())),
                 pa.array([data], pa.binary())], names=["block", "n_ids", "doc_ids", "lengths", "offsets", "codes"])
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), _stored_ids(batch.column(1), batch.column(2))):
                rows.append(row)
                held += len(row[1])
                if held >= BLOCK_IDS:
                    yield block()
                    number, held, rows = number + 1, 0, []
        if rows:
            yield block()

    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kind = "block int, n_ids long, doc_ids array<long>, lengths array<long>, offsets array<long>, codes binary"
    ordered.mapInArrow(pack, kind).withColumn("part", F.spark_partition_id()).write.parquet(f"{path}/blocks")


def _stored_ids(n_tokens: pa.Array, data: pa.Array) -> Iterator[np.ndarray]:
    for count, raw in zip(n_tokens.to_pylist(), data):
        buffer = raw.as_buffer()
        yield np.frombuffer(buffer, "<u2" if buffer.size == 2 * count else "<u4")


def read_token_files(spark: SparkSession, path: str, digest_only: bool = False) -> DataFrame:
    """The documents of ``write_token_files``: doc_id, start (ids before it), n_tokens, ids_crc32 and ids.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers. ``digest_only`` leaves ``ids`` out.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], "u1").astype(np.int64)
    code = spark.sparkContext.broadcast(lengths)
    # One row per file: where its ids begin in the whole sequence.
    sizes = sorted((r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    begins, total = {}, 0
    for part, n in sizes:
        begins[part], total = total, total + n
    base = F.element_at(F.create_map(*[F.lit(x) for pair in begins.items() for x in pair]), F.col("part")) if begins else F.lit(0)
    local = blocks.select("part", "block", "n_ids").groupBy("part").agg(F.array_sort(F.collect_list(F.struct("block", "n_ids"))).alias("all"))
    before = local.select("part", F.posexplode("all").alias("place", "held"), "all").select(
        "part", F.col("held.block").alias("block"), (base + F.aggregate(F.slice("all", F.lit(1), F.col("place")), F.lit(0).cast("long"),
                                                                       lambda a, x: a + x["n_ids"])).alias("start"))
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ("" if digest_only else ", ids array<int>")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(code.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, count, docs, sizes, offsets, data = (batch.column(i)[row] for i in range(6))
                ids = unpack_ids(data.as_py(), offsets.values.to_numpy(), count.as_py(), table)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                columns = [docs.values, pa.array(ends - sizes + start.as_py(), pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                if not digest_only:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in kind.split(", ")])

    return (blocks.join(before, ["part", "block"]).select("start", "n_ids", "doc_ids", "lengths", "offsets", "codes")
            .mapInArrow(unpack, kind))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents below the shared folder and report each document as read back."""
    path = fresh_work_path(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_token_files(spark, path, digest_only=True)
