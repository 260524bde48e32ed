"""Text operators on Columns and MLlib feature transformers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (IDF, CountVectorizerModel, HashingTF, NGram, RegexTokenizer, StopWordsRemover,
                                Tokenizer, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_RUN, delete_ascii_punctuation, map_punctuation_to_space


def normalize_text(df: DataFrame, col: str, mode: str = "space", out: str | None = None) -> DataFrame:
    """Lower-case; ``space`` maps the 11 marks . , " ' ; _ [ ] : * - to spaces, ``delete`` drops all ASCII punctuation."""
    low = F.lower(F.coalesce(F.col(col), F.lit("")))
    norm = map_punctuation_to_space(low) if mode == "space" else delete_ascii_punctuation(low)
    return df.withColumn(out or col, norm)


def tokenize(df: DataFrame, col: str, pattern: str | None = None, out: str = "tokens") -> DataFrame:
    """Lower-cased tokens split on white space (``pattern`` None) or on a regex such as ``\\W``, with their count."""
    tok = (Tokenizer(inputCol=col, outputCol=out) if pattern is None
           else RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, toLowercase=True))
    return tok.transform(df.withColumn(col, F.coalesce(F.col(col), F.lit("")))).withColumn(f"n_{out}", F.size(out))


def remove_stop_words(df: DataFrame, col: str, words: Sequence[str] | None = None, out: str = "filtered") -> DataFrame:
    """Drop stop words ignoring case (English list by default)."""
    rem = StopWordsRemover(inputCol=col, outputCol=out, caseSensitive=False)
    if words is not None:
        rem.setStopWords(list(words))
    return rem.transform(df)


def ngrams(df: DataFrame, col: str, n: int = 2, out: str = "ngrams") -> DataFrame:
    return NGram(n=n, inputCol=col, outputCol=out).transform(df)


def hashing_tf(df: DataFrame, col: str, size: int = 1 << 18, out: str = "tf") -> DataFrame:
    return HashingTF(inputCol=col, outputCol=out, numFeatures=size).transform(df)


def count_vectorize(df: DataFrame, col: str, vocab_size: int, min_df: int = 1, out: str = "counts") -> tuple[DataFrame, list]:
    """Counts over the most frequent terms found in at least ``min_df`` documents (ties by term)."""
    exploded = df.select(F.monotonically_increasing_id().alias("_d"), F.explode(col).alias("term"))
    per_doc = exploded.groupBy("_d", "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = per_doc.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = [r.term for r in stats.filter(F.col("df") >= min_df).orderBy(F.col("total").desc(), "term").limit(vocab_size).collect()]
    model = CountVectorizerModel.from_vocabulary(vocab, inputCol=col, outputCol=out)
    return model.transform(df), vocab


def text_classifier(label: str = "label", text: str = "text") -> Pipeline:
    """Tokens, stop words, TF-IDF and text length into naive Bayes, as one pipeline to fit on training rows."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=WHITESPACE_RUN),
        StopWordsRemover(inputCol="_tokens", outputCol="_filtered"),
        HashingTF(inputCol="_filtered", outputCol="_tf"),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        VectorAssembler(inputCols=["_tfidf", "length"], outputCol="features"),
        NaiveBayes(labelCol=label)])
