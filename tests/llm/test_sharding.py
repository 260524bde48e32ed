"""Shards: even sizes, gapless slots, links kept."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.sharding import document_shards, even_shards, shard_documents


def check(rows, total, shards):
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == total
    assert max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pairs_and_small_groups_stay_together(spark):
    rows = [(i, f"group {i // 3}" if i < 900 else None) for i in range(2000)]
    out = even_shards(spark.createDataFrame(rows, "id long, link string"), "link", 8).collect()
    check(out, 2000, 8)
    homes = defaultdict(set)
    for r in out:
        if r.link:
            homes[r.link].add(r.shard)
    assert sum(len(h) == 1 for h in homes.values()) >= 0.98 * len(homes)


def test_group_larger_than_a_shard_fills_few_shards(spark):
    rows = [(i, "hot" if i < 1000 else f"pair {i // 2}" if i < 1600 else None) for i in range(3000)]
    out = even_shards(spark.createDataFrame(rows, "id long, link string"), "link", 12).collect()
    check(out, 3000, 12)
    hot = [n for _, n in Counter(r.shard for r in out if r.link == "hot").most_common()]
    assert sum(hot[:6]) >= 950, hot
    pairs = defaultdict(set)
    for r in out:
        if r.link:
            pairs[r.link].add(r.shard)
    assert sum(len(h) == 1 for h in pairs.values()) >= 0.85 * len(pairs)


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(None, None)] * 30 + [(1, "same")] * 40 + [(2, ""), (2, "")]])
def test_nulls_repeated_rows_and_tiny_tables(spark, scratch_dir, rows):
    docs = spark.createDataFrame([(*r, "old", 1.5) for r in rows], "doc_id long, text string, shard string, link double")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    out = document_shards(spark, scratch_dir).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    if rows:
        check(out, len(rows), 24)
    whole = shard_documents(docs)
    assert whole.columns == ["doc_id", "text", "link", "shard", "slot"]
    assert Counter((r.doc_id, r.text) for r in whole.collect()) == Counter(rows)


def test_sizes_count_bytes(spark, scratch_dir):
    spark.createDataFrame([(1, "é😀"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    out = {r.doc_id: r for r in document_shards(spark, scratch_dir).withColumn("check", F.lit(0)).collect()}
    assert (out[1].size, out[2].size, out[2].text_crc32, out[1].grown_shard) == (14, 8, 0, None)
