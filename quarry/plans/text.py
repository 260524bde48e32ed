"""Text jobs over the document corpus: word counts, term weights, vocabularies and encodings.

Tokenising is a Column expression (lower-case, optional punctuation mapping, split on runs of
Unicode white space), so it runs inside generated code. Corpus-wide statistics are grouped counts
with map-side combining; top-k lists use ``orderBy().limit()`` (a per-partition top-k, then a
merge). Document frequency joins are keyed by term, where adaptive execution splits a hot term.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (delete_ascii_punctuation, letters_only, map_punctuation_to_space,
                                   split_whitespace)
from quarry.operators.ranking import global_position
from quarry.operators.stats import attach_totals
from quarry.session import publish
from quarry.sources import read_table

# English stop words removed before pairing adjacent words.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "in", "is", "it", "its",
              "of", "on", "or", "that", "the", "to", "was", "were", "will", "with"]
# Plain-text download address of a book page on the book site: site, then the page path, then this suffix.
BOOK_LIST_HEADING = "Top 100 EBooks yesterday"
BOOK_SITE = "http://www.gutenberg.org"
BOOK_SUFFIX = ".txt.utf-8"
#: Documents per counting task, few enough for a task to hold all their words and counts in memory.
DOCUMENTS_PER_TASK = 5_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _text(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def word_tokens(text: Column) -> Column:
    """Words for the word-frequency job: lower-case, 11 punctuation marks to spaces, white-space split."""
    return split_whitespace(map_punctuation_to_space(F.lower(text)))


def plain_tokens(text: Column) -> Column:
    """Lower-cased tokens split on runs of Unicode white space, in text order."""
    return split_whitespace(F.lower(text))


def word_counts(docs: DataFrame, tokens: Column, name: str = "word") -> DataFrame:
    """(doc_id, word, n): occurrences of each word per document.

    Texts are brought together by document before they are split, as a text is much smaller than its rows of words.
    """
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(docs.count() / DOCUMENTS_PER_TASK))
    return (docs.repartition(tasks, "doc_id").select("doc_id", F.explode(tokens).alias(name))
            .groupBy("doc_id", name).agg(F.count(F.lit(1)).alias("n")))


def book_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document word counts: the partial counts the corpus top words are summed from."""
    return word_counts(documents(spark, folder), word_tokens(_text()))


def fixed_width_line(word: Column, n: Column, width: int = 15) -> Column:
    """The word left-justified to ``width`` characters (never cut), then the count."""
    pad = F.greatest(F.lit(0), F.lit(width) - F.length(word))
    return F.concat(word, F.repeat(F.lit(" "), pad), n.cast("string"))


def top_words(counts: DataFrame, k: int = 500) -> DataFrame:
    """The k most frequent words (ties by word) with rank and report line, from (word, n) counts."""
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word"))).cast("int"))
    return ranked.select("rank", "word", F.col("n").cast("long").alias("n"), fixed_width_line(F.col("word"), F.col("n")).alias("line"))


def word_frequency_report(spark: SparkSession, folder: str, k: int = 500) -> DataFrame:
    """The corpus's 500 most frequent words after punctuation mapping, one fixed-width line each.

    Words are counted straight into corpus totals (map-side partial counts); the per-document
    table is not needed for the report.
    """
    words = documents(spark, folder).select(F.explode(word_tokens(_text())).alias("word"), F.lit(1).alias("n"))
    report = publish(top_words(words, k), "word_frequencies")
    # at most k lines, so one file holds them in rank order
    publish(report.orderBy("rank").select("line").coalesce(1), "word_frequency_report", fmt="text")
    return report


def term_frequencies(docs: DataFrame) -> DataFrame:
    return word_counts(docs, plain_tokens(_text()), "term").withColumnRenamed("n", "tf")


def tf_idf(docs: DataFrame) -> DataFrame:
    """(doc_id, term, tf, df, tfidf) with tfidf = tf * ln((N + 1) / (df + 1))."""
    tf = term_frequencies(docs)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("_N"))
    joined = attach_totals(tf.join(df, "term"), n_docs)
    return joined.select("doc_id", "term", "tf", "df",
                         (F.col("tf") * F.log((F.col("_N") + 1) / (F.col("df") + 1))).alias("tfidf"))


def document_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Term count, document frequency and tf-idf per document over white-space tokens."""
    return tf_idf(documents(spark, folder))


def adjacent_pairs(tokens: Column) -> Column:
    """Each adjacent pair joined by one space; empty when fewer than two tokens."""
    return F.when(F.size(tokens) >= 2, F.transform(
        F.sequence(F.lit(2), F.size(tokens)), lambda i: F.concat(F.element_at(tokens, i - 1), F.lit(" "),
                                                                 F.element_at(tokens, i)))
    ).otherwise(F.array().cast("array<string>"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: tokens, count, tokens without stop words, and adjacent pairs of those."""
    docs = documents(spark, folder).select("doc_id", plain_tokens(_text()).alias("tokens"))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    filtered = F.filter("tokens", lambda t: ~F.array_contains(stop, F.lower(t)))
    return (docs.withColumn("n_tokens", F.size("tokens").cast("int")).withColumn("filtered", filtered)
            .withColumn("bigrams", adjacent_pairs(F.col("filtered"))))


def vocabulary(docs: DataFrame, size: int = 1000, min_df: int = 2) -> DataFrame:
    """The ``size`` most frequent terms found in at least ``min_df`` documents, with 0-based idx."""
    tf = term_frequencies(docs)
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = stats.filter(F.col("df") >= min_df).orderBy(F.col("total").desc(), F.col("term")).limit(size)
    idx = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("term"))) - 1
    return top.select("term", idx.cast("int").alias("idx"), F.col("total").cast("long"), F.col("df").cast("long"))


def document_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Count-vector vocabulary: the 1,000 most frequent terms occurring in at least two documents."""
    docs = documents(spark, folder)
    vocab = publish(vocabulary(docs), "document_vocabulary")
    publish(count_vectors(docs, vocab), "document_count_vectors")
    return vocab


def count_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per-document sparse counts over a vocabulary: (doc_id, indices, values), via a term join."""
    tf = term_frequencies(docs).join(F.broadcast(vocab.select("term", "idx")), "term")
    per_doc = tf.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("idx", "tf"))).alias("_e"))
    return per_doc.select("doc_id", F.transform("_e", lambda e: e["idx"]).alias("indices"),
                          F.transform("_e", lambda e: e["tf"].cast("double")).alias("values"))


def sequence_words(text: Column) -> Column:
    """Words for sequence models: lower-case, ASCII punctuation deleted, letter-only pieces kept."""
    return F.filter(split_whitespace(delete_ascii_punctuation(F.lower(text))), letters_only)


def sequence_vocabulary(docs: DataFrame, top_words: int = 5000) -> DataFrame:
    """(word, rank, id) for the words whose id = rank + 3 stays below ``top_words``."""
    pieces = split_whitespace(delete_ascii_punctuation(F.lower(_text())))
    words = docs.select(F.explode(pieces).alias("word")).filter(letters_only(F.col("word")))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    keep = max(top_words - 4, 0)
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(keep)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word")))
    return top.select("word", rank.alias("rank")).withColumn("id", (F.col("rank") + 3).cast("int"))


def encode_sequences(docs: DataFrame, vocab: DataFrame, max_len: int = 500) -> DataFrame:
    """Per document: 1, then word ids (2 when unknown), keeping the last ``max_len``, left-padded with 0.

    The start is a word of its own ('>', which no text holds as a word), so an empty text keeps its row.
    Texts are cut to their last ``max_len`` words before the words become rows.
    """
    words = docs.select("doc_id", F.concat(F.array(F.lit(">")), sequence_words(_text())).alias("_w"))
    last = F.slice("_w", F.greatest(F.size("_w") - max_len, F.lit(0)) + 1, max_len)
    ids = words.select("doc_id", F.posexplode(last).alias("_p", "word")).join(F.broadcast(vocab.select("word", "id")), "word", "left")
    ids = ids.withColumn("id", F.when(F.col("word") == ">", F.lit(1)).otherwise(F.coalesce("id", F.lit(2))))
    per_doc = ids.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("_p", "id"))).alias("_e"))
    seq = F.transform("_e", lambda e: e["id"])
    padded = F.concat(F.array_repeat(F.lit(0), F.lit(max_len) - F.size(seq)), seq)
    return per_doc.select("doc_id", padded.cast("array<int>").alias("seq"))


def review_sequence_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as 500 integer ids of frequency-ranked words (top 5,000 words)."""
    docs = documents(spark, folder)
    return encode_sequences(docs, publish(sequence_vocabulary(docs), "sequence_vocabulary"))


def decode_sequences(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Ids back to text: 1 is '>', 2 is '?', padding is dropped."""
    pos = encoded.select("doc_id", F.posexplode("seq").alias("_p", "id")).filter(F.col("id") != 0)
    named = pos.join(F.broadcast(vocab.select("id", "word")), "id", "left").withColumn(
        "word", F.when(F.col("id") == 1, F.lit(">")).when(F.col("id") == 2, F.lit("?")).otherwise(F.col("word")))
    per_doc = named.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("_p", "word"))).alias("_e"))
    return per_doc.select("doc_id", F.array_join(F.transform("_e", lambda e: e["word"]), " ").alias("text"))


# ---------------------------------------------------------------------------------------------
# Characters


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """One lower-cased text per conversation: its distinct turns in order, joined by newlines."""
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    per_conv = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_t"))
    joined = F.array_join(F.transform("_t", lambda t: F.coalesce(t["text"], F.lit(""))), "\n")
    return per_conv.select("conv_id", F.lower(joined).alias("text"))


def char_windows(texts: DataFrame, length: int = 40, step: int = 4) -> DataFrame:
    """(conv_id, start, window, next_char) for starts 0, step, ... below L - length.

    Finding a character counts from the start of its string, so each text is first cut into blocks that run
    ``length`` characters into the next one; the work then grows with the text, not with its square.
    """
    size = 250 * step
    blocks = texts.withColumn("_b", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}"), F.lit(0)))
    blocks = blocks.select("conv_id", "_b", F.posexplode("_b").alias("_i", "_text"))
    more = F.substring(F.coalesce(F.try_element_at("_b", F.col("_i") + 2), F.lit("")), 1, length)
    if length > size:
        raise ValueError(f"windows of {length} characters need a step of at least {-(-length // 250)}")
    blocks = blocks.select("conv_id", (F.col("_i") * size).alias("_at"), F.concat("_text", more).alias("_text"))
    blocks = blocks.withColumn("_L", F.length("_text")).filter(F.col("_L") > length)
    starts = blocks.select("conv_id", "_at", "_text", F.explode(F.sequence(F.lit(0), F.col("_L") - length - 1, F.lit(step))).alias("_s"))
    return starts.select("conv_id", (F.col("_at") + F.col("_s")).cast("int").alias("start"),
                         F.substring("_text", F.col("_s") + 1, length).alias("window"),
                         F.substring("_text", F.col("_s") + length + 1, 1).alias("next_char"))


def char_window_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Character windows of 40 every 4 characters with the next character."""
    texts = conversation_texts(read_table(spark, folder, "conversations"))
    publish(char_dictionary(texts), "character_dictionary")
    return char_windows(texts)


def char_dictionary(texts: DataFrame) -> DataFrame:
    """Sorted distinct characters with 0-based positions."""
    chars = texts.select(F.explode(F.regexp_extract_all("text", F.lit("(?s)(.)"), 1)).alias("char")).distinct()
    return global_position(chars, ["char"], "_p").select("char", (F.col("_p") - 1).cast("int").alias("position"))


def next_char_table(windows: DataFrame, order: int = 3, temperature: float = 0.5) -> DataFrame:
    """P(next | last ``order`` characters) proportional to count^(1 / temperature)."""
    ctx = windows.select(F.substring("window", -order, order).alias("context"), "next_char")
    counts = ctx.groupBy("context", "next_char").agg(F.count(F.lit(1)).alias("n"))
    w = F.pow(F.col("n").cast("double"), F.lit(1.0 / temperature))
    return counts.withColumn("p", w / F.sum(w).over(Window.partitionBy("context")))


def next_char_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Next-character distribution after each three-character context, temperature 0.5."""
    return next_char_table(char_windows(conversation_texts(read_table(spark, folder, "conversations"))))


# ---------------------------------------------------------------------------------------------
# Links


def _strip_markup_noise(html: Column) -> Column:
    no_scripts = F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->", " ")
    return no_scripts


def extract_links(pages: DataFrame, heading: str | None = None, href_contains: str | None = "/ebooks/",
                  site: str = BOOK_SITE, suffix: str = BOOK_SUFFIX) -> DataFrame:
    """Links directly inside list items (of the ordered list after the ``heading`` h2, if given),
    filtered by ``href_contains`` and rewritten to ``site + href + suffix``."""
    html = _strip_markup_noise(F.coalesce(F.col("html"), F.lit("")))
    if heading is not None:
        after = F.regexp_extract(html, r"(?is)<h2\b[^>]*>\s*" + _regex_quote(heading) + r"\s*</h2>(.*)", 1)
        html = F.regexp_extract(after, r"(?is)^\s*(?:<(?!ol\b)[^>]*>\s*)*<ol\b[^>]*>(.*?)</ol>", 1)
    hrefs = F.regexp_extract_all(html, F.lit(r"(?is)<li\b[^>]*>\s*<a\b[^>]*?\bhref\s*=\s*[\"']([^\"']*)[\"']"), 1)
    links = pages.select("page_id", F.posexplode(hrefs).alias("position", "href"))
    if href_contains:
        links = links.filter(F.col("href").contains(href_contains))
    return links.select("page_id", F.col("position").cast("int"), "href",
                        F.concat(F.lit(site), F.col("href"), F.lit(suffix)).alias("url"))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def book_link_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Download URLs of the books in the ordered list below each stored page's ``BOOK_LIST_HEADING``."""
    return extract_links(read_table(spark, folder, "pages"), BOOK_LIST_HEADING)


# ---------------------------------------------------------------------------------------------
# Labelled documents


def document_labels(labels: DataFrame) -> DataFrame:
    """One label per document; conflicting repeated rows or a null toxic leave it unlabelled."""
    per_doc = labels.groupBy("doc_id").agg(F.count_distinct(F.struct("quality", "toxic")).alias("_k"),
                                           F.max("toxic").alias("toxic"), F.count(F.lit(1)).alias("_rows"),
                                           F.count("toxic").alias("_nn"))
    return (per_doc.filter((F.col("_k") == 1) & (F.col("_nn") == F.col("_rows")))
            .select("doc_id", F.col("toxic").cast("int").alias("toxic")))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder).dropDuplicates(["doc_id"])
    return docs.join(document_labels(read_table(spark, folder, "labels")), "doc_id")


def naive_bayes_table(docs: DataFrame, label: str = "toxic") -> DataFrame:
    """Closed-form multinomial naive Bayes with add-one smoothing: one row per (class, term)."""
    # Words are counted straight into class totals; no table by document is needed.
    per_class_term = (docs.select(F.col(label).alias("class"), F.explode(plain_tokens(_text())).alias("term"))
                      .groupBy("class", "term").agg(F.count(F.lit(1)).alias("_c")))
    terms = per_class_term.select("term").distinct()
    v = terms.agg(F.count(F.lit(1)).alias("_V"))
    classes = docs.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("_docs"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n_docs"))
    class_tokens = per_class_term.groupBy("class").agg(F.sum("_c").alias("_tokens"))
    grid = terms.select("term", F.explode(F.array(F.lit(0), F.lit(1))).alias("class"))
    cells = (grid.join(per_class_term, ["class", "term"], "left")
             .join(F.broadcast(classes), "class", "left").join(F.broadcast(class_tokens), "class", "left"))
    cells = attach_totals(attach_totals(cells, v), n_docs)
    return cells.select(
        F.col("class").cast("int"), "term",
        F.log((F.coalesce(F.col("_c"), F.lit(0)) + 1) / (F.coalesce(F.col("_tokens"), F.lit(0)) + F.col("_V"))).alias("log_likelihood"),
        F.log(F.try_divide(F.coalesce(F.col("_docs"), F.lit(0)).cast("double"), F.col("_n_docs"))).alias("log_prior"))


def toxic_naive_bayes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes log priors and smoothed log likelihoods of the toxic label over term counts."""
    return naive_bayes_table(labelled_documents(spark, folder))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same answers, used by the tests.

_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"

_WORDS_SQL = f"""
WITH t AS (SELECT doc_id, translate(lower(coalesce(text, '')), '.,"'';_[]:*-', '           ') AS s FROM documents),
w AS (SELECT doc_id, unnest(regexp_split_to_array(s, '{_WS}')) AS word FROM t),
c AS (SELECT doc_id, word, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL)
"""

BOOK_WORD_COUNTS_SQL = _WORDS_SQL + "SELECT * FROM c"

WORD_FREQUENCY_REPORT_SQL = _WORDS_SQL + """,
tot AS (SELECT word, sum(n) AS n FROM c GROUP BY word),
top AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM tot
        ORDER BY n DESC, word LIMIT 500)
SELECT rank, word, n, word || repeat(' ', greatest(0, 15 - length(word))) || CAST(n AS VARCHAR) AS line FROM top
"""

_TERMS_SQL = f"""
WITH t AS (SELECT doc_id, unnest(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL)
"""

DOCUMENT_TF_IDF_SQL = _TERMS_SQL + """,
d AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM documents)
SELECT doc_id, term, tf, df, tf * ln((n.n + 1) / (df + 1)) AS tfidf FROM tf JOIN d USING (term), n
"""

DOCUMENT_VOCABULARY_SQL = _TERMS_SQL + """,
s AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term HAVING count(*) >= 2)
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS idx, CAST(total AS BIGINT) AS total,
       CAST(df AS BIGINT) AS df
FROM s ORDER BY total DESC, term LIMIT 1000
"""

DOCUMENT_TOKENS_SQL = f"""
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}'), lambda x: x <> '') AS tokens
           FROM documents),
f AS (SELECT doc_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens,
             list_filter(tokens, lambda x: NOT list_contains({STOP_WORDS}, lower(x))) AS filtered FROM t)
SELECT doc_id, tokens, n_tokens, filtered,
       CASE WHEN len(filtered) >= 2 THEN [filtered[i - 1] || ' ' || filtered[i] FOR i IN range(2, len(filtered) + 1)]
            ELSE CAST([] AS VARCHAR[]) END AS bigrams
FROM f
"""

_CONV_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations),
t AS (SELECT conv_id, lower(string_agg(coalesce(text, ''), chr(10) ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST)) AS text
      FROM d GROUP BY conv_id),
win AS (SELECT conv_id, CAST(s AS INTEGER) AS start, substring(text, s + 1, 40) AS "window", substring(text, s + 41, 1) AS next_char
        FROM (SELECT conv_id, text, unnest(range(0, length(text) - 40, 4)) AS s FROM t WHERE length(text) > 40))
"""

CHAR_WINDOW_DATASET_SQL = _CONV_SQL + "SELECT * FROM win"

NEXT_CHAR_DISTRIBUTION_SQL = _CONV_SQL + """,
c AS (SELECT right("window", 3) AS context, next_char, count(*) AS n FROM win GROUP BY ALL)
SELECT context, next_char, n, pow(n, 2) / sum(pow(n, 2)) OVER (PARTITION BY context) AS p FROM c
"""

TOXIC_NAIVE_BAYES_MODEL_SQL = f"""
WITH lab AS (SELECT doc_id, max(toxic) AS toxic FROM labels GROUP BY doc_id
             HAVING count(DISTINCT (quality, toxic)) = 1 AND count(toxic) = count(*)),
docs AS (SELECT d.doc_id, d.text, CAST(l.toxic AS INTEGER) AS class FROM (SELECT DISTINCT ON (doc_id) * FROM documents) d
         JOIN lab l USING (doc_id)),
t AS (SELECT doc_id, class, unnest(regexp_split_to_array(lower(coalesce(text, '')), '{_WS}')) AS term FROM docs),
ct AS (SELECT class, term, count(*) AS c FROM t WHERE term <> '' GROUP BY ALL),
terms AS (SELECT DISTINCT term FROM ct),
v AS (SELECT count(*) AS v FROM terms),
tok AS (SELECT class, sum(c) AS n FROM ct GROUP BY class),
pri AS (SELECT class, count(*) AS n FROM docs GROUP BY class),
grid AS (SELECT k.class, terms.term FROM terms, (VALUES (0), (1)) k(class))
SELECT grid.class, grid.term, ln((coalesce(ct.c, 0) + 1) / (coalesce(tok.n, 0) + v.v)) AS log_likelihood,
       CASE WHEN coalesce(pri.n, 0) > 0 THEN ln(pri.n / (SELECT count(*) FROM docs)) END AS log_prior
FROM grid LEFT JOIN ct ON ct.class = grid.class AND ct.term = grid.term LEFT JOIN tok ON tok.class = grid.class
     LEFT JOIN pri ON pri.class = grid.class, v
"""

_PUNCT_SQL = string.punctuation.replace("'", "''")

REVIEW_SEQUENCE_ENCODING_SQL = f"""
WITH w AS (SELECT doc_id, list_filter(regexp_split_to_array(translate(lower(coalesce(text, '')), '{_PUNCT_SQL}', ''), '{_WS}'),
                                      lambda x: regexp_full_match(x, '\\p{{L}}+')) AS words FROM documents),
freq AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word),
vocab AS (SELECT word, row_number() OVER (ORDER BY n DESC, word) + 3 AS id FROM freq),
ids AS (SELECT w.doc_id, list_concat([1], coalesce(list(CASE WHEN v.id < 5000 THEN v.id ELSE 2 END ORDER BY p.pos), [])) AS raw
        FROM w LEFT JOIN (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS pos FROM w) p USING (doc_id)
        LEFT JOIN vocab v ON v.word = p.word GROUP BY w.doc_id)
SELECT doc_id, CAST(list_concat(list_resize(CAST([] AS BIGINT[]), greatest(0, 500 - len(raw)), 0),
                                 CASE WHEN len(raw) > 500 THEN raw[len(raw) - 499:] ELSE raw END) AS INTEGER[]) AS seq
FROM ids
"""
