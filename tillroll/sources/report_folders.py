"""Write a report's files to a staging folder and publish them together.

A report file such as ``product_summary.csv`` is a folder of part files named in row order, so that no single
task has to write a whole week. Every CSV part includes the header. DataFrames keep their existing row order;
a ``.csv`` file contains all columns, while any other file takes a single string column.
"""

import posixpath
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import run_concurrently
from tillroll.sources.batch_folders import escape_batch_id, list_partition_folders
from tillroll.sources.storage import Storage

# RFC 4180 with a header, preserving string values exactly.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_report(
    spark: SparkSession, folder: str, files: Mapping[str, DataFrame]
) -> None:
    """Replace the contents of ``folder`` with the given files. A failed write leaves it unchanged."""
    storage = Storage(spark, folder)
    folder = storage.qualified(folder)
    with storage.staging(posixpath.dirname(folder)) as staging:
        run_concurrently(
            spark,
            *(
                partial(_write_report_file, df, f"{staging}/report/{name}")
                for name, df in files.items()
            ),
        )
        storage.publish(f"{staging}/report", folder)


def publish_batch_reports(
    spark: SparkSession, parent: str, files: Mapping[str, DataFrame]
) -> None:
    """Publish one report per batch to ``<parent>/<batch_id>``. The DataFrames must be sorted by batch first.

    Each file is written for all batches in one pass, and nothing is published until all writes finish. A batch
    with no rows for a CSV gets a header-only file.
    """
    storage = Storage(spark, parent)
    with storage.staging(parent) as staging:
        writes = (
            partial(_write_report_file, df, f"{staging}/{name}", "batch_id")
            for name, df in files.items()
        )
        run_concurrently(spark, *writes)
        partition_paths = {
            name: list_partition_folders(storage, f"{staging}/{name}") for name in files
        }
        for batch_id in sorted(set().union(*partition_paths.values())):
            report_path = f"{staging}/reports/{escape_batch_id(batch_id)}"
            for name, df in files.items():
                if batch_id in partition_paths[name]:
                    storage.move(
                        partition_paths[name][batch_id], f"{report_path}/{name}"
                    )
                elif name.endswith(".csv"):
                    storage.write_line(
                        f"{report_path}/{name}/part-00000.csv",
                        ",".join(df.drop("batch_id").columns),
                    )
            storage.publish(report_path, f"{parent}/{escape_batch_id(batch_id)}")


def read_report_csv(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read published CSV files. If the schema has fewer columns than the files, only the leading ones are read."""
    return spark.read.csv(paths, schema, multiLine=True, **_CSV_OPTIONS)


def _write_report_file(rows: DataFrame, path: str, *partition_by: str) -> None:
    writer = rows.write.partitionBy(*partition_by)
    if path.endswith(".csv"):
        writer.csv(path, **_CSV_OPTIONS)
    else:
        writer.text(path)
