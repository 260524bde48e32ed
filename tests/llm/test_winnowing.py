"""Fingerprints: the rightmost smallest hash of every window, and the guarantee that comes with it."""

from pyspark.sql import functions as F

from quarry.llm.winnowing import fingerprint, fingerprint_text, likeness, positions


def test_every_window_is_covered_and_ties_go_right(spark):
    rows = [(1, "a b c " * 20), (2, " ".join(f"w{i}" for i in range(200))), (3, "x " * 50), (4, "é" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", positions(fingerprint(F.col("text"))))
    found = {r.doc_id: r["at"] for r in docs.collect()}
    assert found[3] == list(range(4, 48))  # equal hashes everywhere: always the right end of the window
    for doc in (1, 2):
        assert max(b - a for a, b in zip(found[doc], found[doc][1:])) <= 5 and found[doc] == sorted(found[doc])
    assert len(found[4]) > 50


def test_shared_passage_of_seven_words_is_found(spark):
    shared = "one two three four five six seven"
    rows = [(f"left side {i} {shared} tail {i}", f"{'pad ' * i}{shared} other") for i in range(40)]
    docs = spark.createDataFrame(rows, "a string, b string")
    assert docs.filter(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))) == 0).count() == 0


def test_equal_empty_and_null_texts(spark):
    docs = spark.createDataFrame([("same text", "same text"), (None, ""), ("", "word"), ("a", "b")], "a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    rows = docs.select(likeness(a, b), fingerprint_text(a) == fingerprint_text(b)).collect()
    assert [tuple(r) for r in rows] == [(1.0, True), (1.0, True), (0.0, False), (0.0, False)]
