"""Every job and analysis, exposed as a function of ``(spark, data_dir)`` over a folder of exported tables.

The exported tables are never modified. A query whose job writes output uses a new folder under
``spark.checkpoint.dir``, so running it is a dry run of the job. Queries that publish files accept a
different folder as ``output_dir``. Each ``*_sql`` module defines the expected results of its corresponding
PySpark module in DuckDB SQL, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import baskets, ingest, models, runs, sales, streams
