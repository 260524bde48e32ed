"""Even shards that keep linked documents together, by balanced label propagation.

Documents start on shards by hash. In each round every linked document looks at where its neighbours
are and asks to move to the shard that holds most of them; a shard admits as many as its free capacity
allows. Neighbours are counted per link group and shard, so a group of any size costs one row per shard
it touches. Afterwards documents beyond a shard's quota give way and, with the documents that have no
links, fill the shards that have room: row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.ranks import ranks
from quarry.session import materialize
from quarry.sources import read_table

SHARDS = 24
ROUNDS = 12


def _unit(*key: Column) -> Column:
    """A number in [0, 1) that depends on the key only."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _array(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _counts(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _admission(asks: np.ndarray, free: np.ndarray) -> np.ndarray:
    """The share of askers each shard admits, so that arrivals fit its free room and its departures.

    ``asks[i, j]`` rows of shard i want to go to shard j. Starting from everybody, shares shrink until
    no shard takes in more than it can hold.
    """
    asked = np.maximum(asks.sum(axis=0), 1)
    share = np.ones(len(free))
    for _ in range(100):
        share = np.minimum(share, (free + asks @ share) / asked)
    return share


def propagate(linked: DataFrame, shards: int, quota: int, rounds: int = ROUNDS) -> DataFrame:
    """``linked`` (link, row_hash, shard, ...) with shards after at most ``rounds`` rounds of moves.

    A group's members move to the shard with most of them among the shards that have room or are being
    left; where more ask than fit, a hash of the row decides who goes now.
    """
    room = np.ones(shards, np.int64)
    for turn in range(rounds):
        votes = linked.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        rank = F.struct(F.col("votes"), F.xxhash64("link", "shard").alias("tie"), F.col("shard"))
        # A full shard keeps its members but attracts no more.
        best = votes.groupBy("link").agg(F.max(F.when(F.get(_array(room.tolist()), F.col("shard")) > 0, rank)).alias("best"))
        asking = linked.join(votes.join(best, "link").select("link", "shard", F.when(F.col("best") > rank, F.col("best.shard"))
                                                             .alias("goal")), ["link", "shard"])
        asking = materialize(asking)
        asks = np.zeros((shards, shards), np.int64)
        for row in asking.filter("goal is not null").groupBy("shard", "goal").count().collect():
            asks[row["shard"], row["goal"]] = row["count"]
        if not asks.any():
            break
        free = np.maximum(0, quota - np.array(_counts(linked, shards)))
        share = _admission(asks, free)
        goes = F.col("goal").isNotNull() & (_unit(F.col("row_hash"), F.lit(turn)) < F.get(_array(share.tolist()), F.col("goal")))
        linked = materialize(asking.withColumn("shard", F.when(goes, F.col("goal")).otherwise(F.col("shard"))).drop("goal"))
        room = np.maximum(0, quota - np.array(_counts(linked, shards))) + (asks * (1 - share)).sum(axis=1).astype(np.int64)
    return linked


def even_shards(rows: DataFrame, link: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, without gaps).

    Rows with the same non-null value in ``link`` are linked. Shard sizes differ by one row at most.
    Repeated rows are placed one by one. An empty table stays empty.
    """
    total = rows.count()
    low, extra = divmod(total, shards)
    quotas = [low + (s < extra) for s in range(shards)]
    own = [c for c in rows.columns]
    held = rows.select(F.struct(*own).alias("row"), F.col(link).alias("link"))
    groups = held.filter("link is not null").groupBy("link").agg(F.count("*").alias("members")).filter("members > 1")
    keyed = held.withColumn("row_hash", F.xxhash64(F.to_json("row")))
    joined = materialize(keyed.withColumn("link", F.coalesce("link", F.concat(F.lit("none "), F.col("row_hash"))))
                         .join(groups, "link", "left"))
    linked = joined.filter("members > 1").drop("members")
    start = F.pmod(F.xxhash64("row_hash"), F.lit(shards)).cast("int")
    linked = propagate(linked.withColumn("shard", start), shards, low, rounds)
    placed = ranks(linked, ["shard"], [F.xxhash64("link"), F.col("link"), F.col("row_hash")], "slot")
    stays = F.col("slot") < F.get(_array(quotas), F.col("shard"))
    kept = [min(q, n) for q, n in zip(quotas, _counts(placed, shards))]
    loose = placed.filter(~stays).select("row", "row_hash", "link").union(
        joined.filter("members is null").select("row", "row_hash", "link"))
    loose = ranks(loose, [], [F.xxhash64("link"), F.col("link"), F.col("row_hash")], "place")
    ends, used = [], 0
    for quota, has in zip(quotas, kept):
        used += quota - has
        ends.append(used)
    shard = F.size(F.filter(_array(ends), lambda end: end <= F.col("place"))).cast("int")
    begins = [0, *ends[:-1]]
    slot = F.col("place") - F.get(_array(begins), F.col("shard")) + F.get(_array(kept), F.col("shard"))
    filled = loose.withColumn("shard", shard).select("row", "shard", slot.cast("long").alias("slot"))
    out = placed.filter(stays).select("row", "shard", F.col("slot").cast("long").alias("slot")).union(filled)
    return out.select(*[F.col("row")[c].alias(c) for c in own if c not in ("shard", "slot")], "shard", "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place all documents on 24 shards of equal row counts, equal texts together as far as they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.md5(text)).alias("text_key"))
    placed = even_shards(docs, "text_key")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs`` with the ``shard`` and ``slot`` of every row; columns of these names are replaced.

    Texts stay out of the propagation: rows are placed by key and size, then joined back. Repeated rows
    are told apart by their number among rows that are equal. Rows with null texts have no links. An
    empty table stays empty.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    keyed = docs.select(F.struct(*own).alias("row")).withColumn("row_key", F.md5(F.to_json("row")))
    keyed = keyed.withColumn("twin", F.row_number().over(Window.partitionBy("row_key").orderBy(F.lit(0))))
    placed = even_shards(keyed.select("row_key", "twin", F.md5("row.text").alias("text_key")), "text_key", shards)
    return (keyed.join(placed.select("row_key", "twin", "shard", "slot"), ["row_key", "twin"])
            .select(*[F.col("row")[c].alias(c) for c in own], "shard", "slot"))
