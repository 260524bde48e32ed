"""Scoring operators: records through a fitted pipeline, tensors through a caller's network, and
image preparation, all batch-wise inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from quarry.functions.scalars import softmax


def score_records(model: PipelineModel, df: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """Raw records through the training-time pipeline to a class, its name and its probability."""
    out = model.transform(df).withColumn("confidence", F.array_max(vector_to_array("probability")))
    if labels is not None:
        out = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(labels)).transform(out)
    return out


def score_tensors(df: DataFrame, make_predict_fn: Callable, col: str, labels: Sequence[str], batch_size: int = 64) -> DataFrame:
    """Apply a caller-supplied trained network (built once per task) to array rows and name the winner."""
    udf = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size)
    names = F.array(*[F.lit(n) for n in labels])
    out = df.withColumn("scores", udf(col)).withColumn("probabilities", softmax("scores"))
    idx = F.array_position("probabilities", F.array_max("probabilities"))
    return out.withColumn("predicted_label", F.element_at(names, idx.cast("int")))


def prepare_images(df: DataFrame, col: str, height: int, width: int, size: int) -> DataFrame:
    """Resize row-major grey images bilinearly to size x size and scale to [0, 1] (Arrow batches)."""
    def resize(batches):
        for pdf in batches:
            out = []
            for pix in pdf[col]:
                img = np.asarray(pix, dtype=float).reshape(height, width) / 255.0
                ys = np.linspace(0, height - 1, size)
                xs = np.linspace(0, width - 1, size)
                y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
                y1, x1 = np.minimum(y0 + 1, height - 1), np.minimum(x0 + 1, width - 1)
                wy, wx = (ys - y0)[:, None], (xs - x0)[None, :]
                top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
                bot = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
                out.append((top * (1 - wy) + bot * wy).ravel().tolist())
            pdf = pdf.copy()
            pdf["image"] = out
            yield pdf
    schema = StructType([*df.schema.fields, StructField("image", ArrayType(FloatType()))])
    return df.mapInPandas(resize, schema)
