"""Jobs that store tables: two runs leave one complete copy of every row, and old versions stay readable."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import diabetes_models, loans, text, vectors
from quarry.session import is_published, publish, published
from quarry.sources import read_table


def test_report_lines_are_in_rank_order(spark, sf0001):
    report = text.word_frequency_report(spark, sf0001).orderBy("rank").collect()
    lines = [r.value for r in published(spark, "word_frequency_report", fmt="text").collect()]
    assert lines == [r.line for r in report]


def test_side_tables(spark, sf0001):
    text.char_window_dataset(spark, sf0001)
    chars = [r.char for r in published(spark, "character_dictionary").orderBy("position").collect()]
    assert chars and chars == sorted(set(chars))
    encoded = text.review_sequence_encoding(spark, sf0001)
    vocab = published(spark, "sequence_vocabulary")
    decoded = text.decode_sequences(encoded, vocab)
    assert decoded.count() == encoded.count() and vocab.agg(F.min("id")).first()[0] == 4
    diabetes_models.model_explanation(spark, sf0001)
    parts = published(spark, "visit_contributions")
    assert parts.count() == parts.select("visit_id", "feature").distinct().count() > 0


def test_char_windows_across_blocks(spark):
    # made-up text with characters outside the basic plane, longer than several blocks
    long = "".join(chr(97 + i * 7 % 26) if i % 11 else "\U0001F600" for i in range(3021))
    df = spark.createDataFrame([(1, long), (2, "short"), (3, None), (4, "x" * 41)], "conv_id long, text string")
    got = {(r.conv_id, r.start): (r.window, r.next_char) for r in text.char_windows(df).collect()}
    want = {(1, s): (long[s:s + 40], long[s + 40]) for s in range(0, len(long) - 40, 4)} | {(4, 0): ("x" * 40, "x")}
    assert got == want


def test_latest_version_counts_even_without_rows(spark):
    rows = spark.range(2).withColumn("day", F.lit("monday"))
    assert not is_published(spark, "two_rows")
    publish(rows, "two_rows", ("day",))
    assert published(spark, "two_rows").count() == 2
    publish(rows.filter("id > 5"), "two_rows", ("day",))
    latest = published(spark, "two_rows")
    assert latest.count() == 0 and sorted(latest.columns) == ["day", "id"]
