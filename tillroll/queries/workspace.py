"""Helpers for setting up a query's output location."""

import logging

from pyspark.sql import SparkSession

from tillroll.plans.reporting import Reporter
from tillroll.sources.exported import ExportedTables
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Log and return the output folder: ``output_dir`` if given, otherwise a new path in the shared scratch folder."""
    folder = output_dir or new_scratch_path(spark, purpose)
    log.info("Publishing in %s", folder)
    return folder


def create_lake(spark: SparkSession, output_dir: str | None = None) -> Lake:
    """Create an empty lake in the folder returned by `resolve_output_folder`."""
    return Lake(spark, resolve_output_folder(spark, output_dir, "lake"))


def create_reporter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Reporter:
    """Create a reporter that reads the exported tables directly and publishes to an empty lake."""
    export = ExportedTables(spark, data_dir)
    return Reporter(
        create_lake(spark, output_dir),
        export.transactions(),
        export.registry(),
        export.quarantined(),
    )
