"""The user-function surface: vectorised scalar functions and per-task batch mappers.

Both run Python on Arrow batches inside Spark tasks (never row by row): ``apply_scalar`` wraps a
pandas function of one or more columns, returning a value or a struct of named values;
``apply_batches`` sets up once per task (load a model, open a dictionary) and maps each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series | pd.DataFrame], cols: Sequence[str], return_type: str,
                 out: str = "result") -> DataFrame:
    """Add ``out`` = fn(*columns) evaluated on Arrow batches; a struct type returns several values."""
    udf = pandas_udf(fn, returnType=return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_batches(df: DataFrame, init: Callable[[], object], run: Callable[[object, pd.DataFrame], pd.DataFrame],
                  schema: str) -> DataFrame:
    """Call ``init`` once per task, then ``run(state, batch)`` for each Arrow batch of the task."""
    def mapper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = init()
        for batch in batches:
            yield run(state, batch)
    return df.mapInPandas(mapper, schema)
