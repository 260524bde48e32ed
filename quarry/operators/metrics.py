"""Evaluation of binary classifiers from a table of truth, prediction and score.

Everything reduces to small grouped counts: the confusion cells per group, or counts per
distinct score; ROC points and the rank-based AUC then come from running totals that are
computed without gathering a group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals


def confusion_cells(pairs: DataFrame, by: Sequence[str], truth: str = "y", pred: str = "yhat") -> DataFrame:
    """All four (true_class, predicted_class) cells per group, zero counts included."""
    counts = pairs.groupBy(*by, F.col(truth).cast("int").alias("true_class"),
                           F.col(pred).cast("int").alias("predicted_class")).agg(F.count(F.lit(1)).alias("n"))
    groups = pairs.select(*by).distinct()
    cells = groups.select(*by, F.explode(F.array(*[
        F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class")) for t in (0, 1) for p in (0, 1)
    ])).alias("c")).select(*by, "c.true_class", "c.predicted_class")
    return (cells.join(counts, [*by, "true_class", "predicted_class"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))


def confusion_matrix(pairs: DataFrame, by: Sequence[str], truth: str = "y", pred: str = "yhat") -> DataFrame:
    cells = confusion_cells(pairs, by, truth, pred)
    totals = cells.groupBy(*by, "true_class").agg(F.sum("n").alias("_row"))
    return (cells.join(totals, [*by, "true_class"])
            .withColumn("row_share", F.try_divide(F.col("n").cast("double"), F.col("_row")))
            .drop("_row"))


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def classification_report(pairs: DataFrame, by: Sequence[str], truth: str = "y", pred: str = "yhat") -> DataFrame:
    """Rows '0', '1', 'macro avg', 'weighted avg' and 'accuracy' per group; empty denominators give 0."""
    cells = confusion_cells(pairs, by, truth, pred)
    wide = cells.groupBy(*by).agg(*[
        F.coalesce(F.sum(F.when((F.col("true_class") == t) & (F.col("predicted_class") == p), F.col("n"))),
                   F.lit(0)).alias(f"n{t}{p}")
        for t in (0, 1) for p in (0, 1)])
    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    per_class = []
    for c in (0, 1):
        o = 1 - c
        tp, fp, fn = F.col(f"n{c}{c}"), F.col(f"n{o}{c}"), F.col(f"n{c}{o}")
        prec, rec = _safe(tp, tp + fp), _safe(tp, tp + fn)
        per_class.append((prec, rec, _safe(2 * prec * rec, prec + rec), tp + fn))
    (p0, r0, f0, s0), (p1, r1, f1, s1) = per_class
    def row(label, prec, rec, f1, support):
        return F.struct(F.lit(label).alias("row_label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", _safe(p0 * s0 + p1 * s1, total), _safe(r0 * s0 + r1 * s1, total),
            _safe(f0 * s0 + f1 * s1, total), total),
        row("accuracy", none, none, _safe(F.col("n00") + F.col("n11"), total), total))
    return wide.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def score_counts(pairs: DataFrame, by: Sequence[str], truth: str = "y", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (map-side partial aggregation)."""
    return (pairs.filter(F.col(score).isNotNull())
            .groupBy(*by, F.col(score).cast("double").alias("threshold"))
            .agg(F.count_if(F.col(truth) == 1).alias("pos"), F.count_if(F.col(truth) == 0).alias("neg")))


def roc_curve(pairs: DataFrame, by: Sequence[str], truth: str = "y", score: str = "score") -> DataFrame:
    """One point per distinct score t: rates of positives and negatives with score >= t."""
    counts = score_counts(pairs, by, truth, score)
    cum = running_totals(counts, by, [F.col("threshold").desc()], {"_tp": "pos", "_fp": "neg"})
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return (cum.join(totals, list(by))
            .select(*by, "threshold", F.try_divide(F.col("_fp"), F.col("_N")).alias("fpr"),
                    F.try_divide(F.col("_tp"), F.col("_P")).alias("tpr")))


def roc_auc(pairs: DataFrame, by: Sequence[str], truth: str = "y", score: str = "score") -> DataFrame:
    """Probability that a positive outranks a negative, ties counting one half."""
    counts = score_counts(pairs, by, truth, score)
    below = running_totals(counts, by, ["threshold"], {"_neg_below": "neg"}, inclusive=False)
    agg = below.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("_wins"))
    return agg.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"),
                      F.try_divide(F.col("_wins"), F.col("n_pos") * F.col("n_neg")).alias("auc"))


def log_loss(pairs: DataFrame, by: Sequence[str], truth: str = "y", prob: str = "score",
             eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(truth).cast("double")
    return (pairs.filter(F.col(prob).isNotNull())
            .groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                              F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss")))
