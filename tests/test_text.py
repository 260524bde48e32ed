import pytest

from quarry.plans import text as tx
from tests.oracle import assert_same, duck_over

CASES = [
    (tx.book_word_counts, tx.BOOK_WORD_COUNTS_SQL, ["doc_id", "word"]),
    (tx.word_frequency_report, tx.WORD_FREQUENCY_REPORT_SQL, ["rank"]),
    (tx.document_tf_idf, tx.DOCUMENT_TF_IDF_SQL, ["doc_id", "term"]),
    (tx.document_vocabulary, tx.DOCUMENT_VOCABULARY_SQL, ["term"]),
    (tx.document_tokens, tx.DOCUMENT_TOKENS_SQL, ["doc_id"]),
    (tx.char_window_dataset, tx.CHAR_WINDOW_DATASET_SQL, ["conv_id", "start"]),
    (tx.next_char_distribution, tx.NEXT_CHAR_DISTRIBUTION_SQL, ["context", "next_char"]),
    (tx.toxic_naive_bayes_model, tx.TOXIC_NAIVE_BAYES_MODEL_SQL, ["class", "term"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key)


def test_word_counts_sum_to_report(spark, sf001):
    counts = tx.book_word_counts(spark, sf001)
    report = {r.word: r.n for r in tx.word_frequency_report(spark, sf001).collect()}
    sums = {r.word: r.n for r in counts.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert all(sums[w] == n for w, n in report.items())


def test_whitespace_split_matches_python(spark):
    # made-up texts with odd white space for the test
    texts = ["a b c\x1cd\te\n\nf", "  lead and trail  ", "", "x　y z\x85w"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in df.select("doc_id", tx.plain_tokens(df.text).alias("tokens")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == t.lower().split()


def test_sequence_encoding_matches_python(spark, sf001):
    import string as s
    docs = duck_over(sf001).execute("SELECT doc_id, text FROM documents").fetchall()
    words = {d: [w for w in (t or "").lower().translate(str.maketrans("", "", s.punctuation)).split() if w.isalpha()]
             for d, t in docs}
    from collections import Counter
    freq = Counter(w for ws in words.values() for w in ws)
    rank = {w: i + 1 for i, (w, _) in enumerate(sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode())))}
    got = {r.doc_id: r.seq for r in tx.review_sequence_encoding(spark, sf001).collect()}
    for d, ws in words.items():
        ids = [1] + [rank[w] + 3 if rank[w] + 3 < 5000 else 2 for w in ws]
        want = ([0] * max(0, 500 - len(ids)) + ids)[-500:]
        assert got[d] == want, d


def test_char_windows_count_law(spark):
    # made-up conversation text for the test
    text = "abcdefghij" * 17 + "xyz"
    df = spark.createDataFrame([(1, 1, "user", text), (1, 1, "user", text)], "conv_id long, turn long, role string, text string")
    rows = tx.char_windows(tx.conversation_texts(df)).collect()
    assert len(rows) == -(-(len(text) - 40) // 4)
    assert all(r.window == text[r.start:r.start + 40] and r.next_char == text[r.start + 40] for r in rows)


def test_links_after_heading(spark):
    # made-up page for the test
    html = ("<html><script>var x='<li><a href=\"/ebooks/999\">no</a></li>';</script>"
            "<h2>Other list</h2><ol><li><a href=\"/ebooks/1\">a</a></li></ol>"
            "<h2 id='t'>Top 100 EBooks yesterday</h2>\n<ol>\n<li><a href=\"/ebooks/11\">b</a></li>"
            "<li><b><a href=\"/ebooks/12\">nested, not direct</a></b></li><li><a href=\"/about\">c</a></li>"
            "<li><a href='/ebooks/13'>d</a></li></ol><ol><li><a href=\"/ebooks/14\">later list</a></li></ol></html>")
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [r.url for r in tx.extract_links(pages, heading="Top 100 EBooks yesterday").orderBy("position").collect()]
    assert got == [tx.BOOK_SITE + "/ebooks/11" + tx.BOOK_SUFFIX, tx.BOOK_SITE + "/ebooks/13" + tx.BOOK_SUFFIX]
    every = [r.href for r in tx.extract_links(pages).orderBy("position").collect()]
    assert every == ["/ebooks/1", "/ebooks/11", "/ebooks/13", "/ebooks/14"]


def test_sequence_encoding_matches_sql(spark, sf001):
    assert_same(tx.review_sequence_encoding(spark, sf001), tx.REVIEW_SEQUENCE_ENCODING_SQL, sf001, ["doc_id"])
