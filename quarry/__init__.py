"""quarry: DataFrame-in, DataFrame-out analytics jobs on Spark.

The package is split the way a Spark job is built:

* ``sources``   - readers for tables, delimited files, JSON lines, file sets and text corpora
* ``functions`` - Column-expression helpers (seeded hashing, text normalisation, dates, geometry)
* ``operators`` - reusable DataFrame operators (ranking, profiling, statistics, metrics, features)
* ``plans``     - the analytics jobs themselves, one module per subject area
* ``streaming`` - Structured Streaming versions of the monitoring and intake jobs
"""

__version__ = "0.1.0"
