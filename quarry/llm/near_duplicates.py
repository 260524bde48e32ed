"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle space contributes both its smallest and its largest value to a
document's signature, so a signature of 150 values costs 75 hash evaluations per shingle; both
values agree between two documents with probability equal to their Jaccard similarity. Signatures
are cut into bands, and documents that share a band are candidates.

No bucket is expanded into all pairs. Texts with equal shingle sets are one node from the start, and
each bucket compares its members with a few leaders. In buckets that still hold several components
after that, members outside the main component meet the others block by block inside tasks. Where more
than one block lies outside, rare shingles first tell who can be similar at all: such sets must share
one of their rarest, so pages of one template that differ in the rest are never compared. Every
reported link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import NON_SPACE, find_words, mix, pieces, shingle_hashes
from quarry.session import fresh_work_path, materialize
from quarry.sources import read_table

#: Slots of the table that counts shingles to tell rare from common ones. Its size is fixed; shingles that
#: share a slot only change which of them counts as rarer.
COUNT_SLOTS = 1 << 20


@dataclass(frozen=True)
class NearDuplicateRule:
    """What counts as a near duplicate, and how candidates are searched.

    With 30 bands of 5 values a pair at similarity 0.80 is missed with probability 7e-6, at 0.85
    with 2e-8. ``similarity`` is in percent, so the comparison is exact in integers. ``block`` is the
    number of shingles one task holds at a time (a longer text is a block of its own), ``group`` the
    number of texts around one rare shingle up to which they are compared pair by pair.
    """

    words: int = 5
    similarity: int = 80
    permutations: int = 75
    band_values: int = 5
    seed: int = 11
    leaders: int = 4
    block: int = 200_000
    group: int = 16


def _multipliers(rule: NearDuplicateRule) -> np.ndarray:
    draw = np.random.default_rng(rule.seed).integers(1, 1 << 63, rule.permutations, dtype=np.uint64)
    return draw * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words make one shingle, none an empty set."""
    for start, stop, data, offsets in pieces(column):
        found = find_words(data, offsets, NON_SPACE)
        runs = shingle_hashes(found.hashes, words)
        for i in range(stop - start):
            first, last = found.first[i], found.first[i + 1]
            if last - first >= words:
                yield np.unique(runs[first:last - words + 1])
            elif last > first:
                yield shingle_hashes(found.hashes[first:last], int(last - first))
            else:
                yield runs[:0]


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest and largest value of the shingles under each permutation."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for at in range(0, len(shingles), 2048):
        values = shingles[at:at + 2048, None] * multipliers
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    return np.concatenate([low, high])


def _band_keys(signatures: np.ndarray, band_values: int) -> np.ndarray:
    """One 64-bit key per document and band; keys of different bands differ."""
    bands = signatures.shape[1] // band_values
    cells = signatures[:, :bands * band_values].reshape(len(signatures), bands, band_values)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), cells.shape[:2]).copy()
    for j in range(band_values):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + cells[:, :, j])
    return keys.view(np.int64)


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, node (digest of the shingle set) and its band keys."""
    multipliers = _multipliers(rule)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, rows = [], [], []
            for shingles in shingle_sets(batch.column(1), rule.words):
                sizes.append(len(shingles))
                nodes.append(_node(shingles) if len(shingles) else None)
                if len(shingles):
                    rows.append(min_max_signature(shingles, multipliers))
            keys = iter(_band_keys(np.array(rows), rule.band_values) if rows else ())
            bands = [next(keys) if n else None for n in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, node binary, bands array<long>")


def _confirmed(tasks: DataFrame, docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Links (a, b) between the ``few`` and the other nodes of each task, checked on full shingle sets.

    ``tasks`` has task, few (boolean), node, comp and doc_id (a document with that shingle set). Nodes
    with equal ``comp`` are already connected and are not compared.
    """
    similarity, words = rule.similarity, rule.words

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        few, comps, nodes = (table[c].to_pylist() for c in ("few", "comp", "node"))
        one, many, seen = [], [], set()
        text = table["text"].combine_chunks()
        for i, shingles in enumerate(shingle_sets(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, words)):
            if (few[i], nodes[i]) not in seen and _node(shingles) == nodes[i]:
                seen.add((few[i], nodes[i]))
                (one if few[i] else many).append((i, shingles))
        links: list[tuple[bytes, bytes]] = []
        if one and many:
            sizes = np.array([len(s) for _, s in many])
            owner = np.repeat(np.arange(len(many)), sizes)
            values = np.concatenate([s for _, s in many])
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            for i, shingles in one:
                left = np.searchsorted(values, shingles, side="left")
                count = np.searchsorted(values, shingles, side="right") - left
                left, count = left[count > 0], count[count > 0]
                at = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared = np.bincount(owner[at], minlength=len(many))
                near = np.flatnonzero(100 * shared >= similarity * (sizes + len(shingles) - shared))
                links += [(nodes[i], nodes[many[j][0]]) for j in near if comps[i] != comps[many[j][0]]]
        return pa.table({"a": pa.array([x[0] for x in links], pa.binary()),
                         "b": pa.array([x[1] for x in links], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (tasks.join(texts, "doc_id").select("task", "few", "node", "comp", "text")
            .groupBy("task").applyInArrow(run, "a binary, b binary"))


def _pair_tasks(pairs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Tasks that compare each ``leader`` with its nodes, from (leader, leader_doc, node, doc_id, size)."""
    block = F.pmod(F.xxhash64("node"), F.greatest(F.lit(1), F.ceil(F.col("total") / rule.block)))
    sized = pairs.join(pairs.groupBy("leader").agg(F.sum("size").alias("total")), "leader")
    sized = sized.withColumn("task", F.struct("leader", block.alias("block")))
    many = sized.select("task", F.lit(False).alias("few"), "node", F.col("node").alias("comp"), "doc_id")
    few = sized.select("task", F.lit(True).alias("few"), F.col("leader").alias("node"),
                       F.col("leader").alias("comp"), F.col("leader_doc").alias("doc_id")).distinct()
    return many.union(few)


def _leader_tasks(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Compare each bucket's members with its first few nodes, each pair once over all bands."""
    first = Window.partitionBy("key").orderBy("node")
    leaders = (members.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= rule.leaders)
               .select("key", F.col("node").alias("leader"), F.col("doc_id").alias("leader_doc")))
    pairs = materialize(members.join(leaders, "key").filter(F.col("leader") < F.col("node"))
                        .select("leader", "leader_doc", "node", "doc_id", "size").distinct())
    return _pair_tasks(pairs, rule)


def _with_main(held: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the ``main`` one, its size ``most`` and the ``total``."""
    shares = held.groupBy("key", "comp").agg(F.sum("size").alias("part"))
    main = (shares.groupBy("key").agg(F.max_by("comp", F.struct("part", "comp")).alias("main"),
                                      F.sum("part").alias("total"), F.max("part").alias("most"))
            .filter(F.col("total") > F.col("most")))
    return held.join(main, "key").select("key", "node", "doc_id", "size", "comp", "main", "total", "most")


def _unsettled(members: DataFrame, labels: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Members of buckets that hold several components and were too large for their leaders to have met everyone."""
    large = members.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > rule.leaders + 1).select("key")
    return _with_main(members.join(large, "key").join(labels, "node", "left").withColumn("comp", F.coalesce("label", "node")))


def _shingle_counts(texts: DataFrame, rule: NearDuplicateRule) -> np.ndarray:
    """In how many ``texts`` the shingles of each slot occur."""
    words = rule.words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                counts[_slots(shingles)] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def _rare_shingles(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """(shingle, node): the rarest shingles of every node, so many that two similar nodes share one.

    Sets x and y at similarity t share at least t * |x| shingles. If all are put in one order, the first
    |x| - t * |x| + 1 of x and as many of y by its size cannot be disjoint.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, rule))
    words, similarity = rule.words, rule.similarity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare, nodes = [np.zeros(0, np.uint64)], []
            for shingles in shingle_sets(batch.column(0), words):
                needed = len(shingles) + (-similarity * len(shingles)) // 100 + 1 if len(shingles) else 0
                rare.append(shingles[np.lexsort((shingles, shared.value[_slots(shingles)]))[:needed]])
                nodes += [_node(shingles)] * needed
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rare).view(np.int64)), pa.array(nodes, pa.binary())],
                                             names=["shingle", "node"])

    return texts.select("text").mapInArrow(run, "shingle long, node binary")


def _rare_pairs(groups: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pairs of different components around one rare shingle, each once, if their sizes allow a link."""
    small = groups.filter(F.col("n") <= rule.group)
    leaders = small.select("shingle", F.col("node").alias("leader"), F.col("doc_id").alias("leader_doc"),
                           F.col("comp").alias("leader_comp"), F.col("size").alias("leader_size"))
    alike = 100 * F.least("size", "leader_size") >= rule.similarity * F.greatest("size", "leader_size")
    return (small.join(leaders, "shingle").filter((F.col("leader") < F.col("node")) & (F.col("leader_comp") != F.col("comp")) & alike)
            .select("leader", "leader_doc", "node", "doc_id", "size").distinct())


def _block_tasks(held: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Within each bucket, members outside the main component against all members, cut into blocks on both sides."""
    blocks = F.ceil(F.col("total") / rule.block).cast("int")
    few_blocks = F.ceil((F.col("total") - F.col("most")) / rule.block).cast("int")
    spot = F.xxhash64("node")

    def task(few_block, block):
        return F.struct("key", few_block.cast("int").alias("few_block"), block.cast("int").alias("block")).alias("task")

    many = (held.withColumn("other", F.explode(F.sequence(F.lit(0), few_blocks - 1)))
            .select(task(F.col("other"), F.pmod(spot, blocks)), F.lit(False).alias("few"), "node", "comp", "doc_id"))
    few = (held.filter(F.col("comp") != F.col("main"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select(task(F.pmod(spot, few_blocks), F.col("other")), F.lit(True).alias("few"), "node", "comp", "doc_id"))
    return many.union(few)


def _stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder in columns, which takes less room than a checkpoint."""
    path = fresh_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _remaining_links(held: DataFrame, docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Links among ``held``, the members of unsettled buckets, that their leaders could not find."""
    outside = F.col("total") - F.col("most")
    wide = held.filter(outside > rule.block)
    if wide.isEmpty():
        return _confirmed(_block_tasks(held, rule), docs, rule)
    nodes = wide.select("node", "doc_id", "size", "comp").distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = _stored(rows.join(nodes.select("doc_id").distinct(), "doc_id", "left_semi"), "unsettled-texts")
    rare = _stored(_rare_shingles(texts, rule).join(nodes, "node"), "rare-shingles")
    mixed = (rare.groupBy("shingle").agg(F.count("*").alias("n"), F.min("comp").alias("low"), F.max("comp").alias("high"))
             .filter("low < high").select("shingle", "n"))
    groups = _stored(rare.join(mixed, "shingle"), "mixed-groups")
    near = _confirmed(_pair_tasks(materialize(_rare_pairs(groups, rule)), rule), texts, rule)
    crowded = groups.filter(F.col("n") > rule.group).select("node").distinct()
    left = _with_main(wide.select("key", "node", "doc_id", "size", "comp").join(crowded, "node", "left_semi"))
    return near.union(_confirmed(_block_tasks(held.filter(outside <= rule.block).unionByName(left), rule), docs, rule))


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """Every row's near-duplicate group: doc_id, n_shingles, component_id, kept.

    ``docs`` has doc_id and text; other columns are ignored. Documents whose word-shingle sets have at
    least the rule's Jaccard similarity are linked, and ``component_id`` is the smallest doc_id
    reachable over links. ``kept`` marks the rows whose doc_id is the component's. Null, empty and
    blank texts have no shingles and stand alone. Rows with equal doc_id are separate texts under one
    name. A row without doc_id never names a group: alone it has a null component_id and is kept, in a
    group with named rows it is dropped. An empty table gives an empty result.
    """
    hashed = materialize(signatures(docs, rule))
    nodes = (hashed.filter(F.col("node").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    nodes = materialize(nodes)
    members = nodes.select(F.explode("bands").alias("key"), "node", "doc_id", "size")
    links = materialize(_confirmed(_leader_tasks(members, rule), docs, rule))
    labels = connected_components(links)
    held = materialize(_unsettled(members, labels, rule))
    if not held.isEmpty():
        rest = materialize(_remaining_links(held, docs, rule))
        if not rest.isEmpty():
            labels = connected_components(links.union(rest))
    named = nodes.join(labels, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(smallest, "label").select("node", "component_id")
    placed = hashed.join(groups, "node").select("doc_id", "n_shingles", "component_id")
    # Rows that no group can hold stay out of the join, so they do not meet in one partition.
    alone = hashed.filter(F.col("node").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    unnamed = (hashed.filter(F.col("node").isNotNull() & F.col("doc_id").isNull())
               .join(groups, "node", "left").select("doc_id", "n_shingles", "component_id"))
    placed = placed.filter(F.col("doc_id").isNotNull()).union(alone).union(unnamed)
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with ``number``: a unique row number that rises with doc_id, nulls last."""
    path = fresh_work_path(docs.sparkSession, "numbered")
    order = F.col("doc_id").asc_nulls_last()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id")).repartitionByRange(order).sortWithinPartitions(order)
    rows.select("row", F.monotonically_increasing_id().alias("number")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def keep_one_of_each(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: the row with the smallest doc_id stays of each group.

    Where ids are missing or repeated, rows go by number instead, so copies go whatever their ids are.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.filter("doc_id is null or count > 1").isEmpty():
        return docs.join(near_duplicates(docs, rule).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    rows = _numbered(docs)
    kept = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), rule).filter("kept")
    return rows.join(kept.select(F.col("doc_id").alias("number")), "number", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), NearDuplicateRule(words=3, similarity=85))
