"""Inventory of the outputs written by earlier runs."""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.lake import (
    BATCH_REPORTS,
    CLEAN_FOLDER,
    EVALUATION,
    HISTORICAL,
    RECOMMENDATIONS,
    REPORTS_FOLDER,
    Lake,
    ReportType,
)
from tillroll.sources.report_folders import read_report_csv
from tillroll.sources.scratch import create_small_df

_ORDERS_LINE_PATTERN = r"\AOrders +: ([0-9]+)\z"


class ReportInstance(NamedTuple):
    """Identifies one report folder. ``batch_id`` is None for the historical report."""

    report: ReportType
    batch_id: str | None

    def is_in(self, lake: Lake) -> bool:
        return lake.storage.exists(
            f"{lake.report_folder(*self)}/{self.report.text_file}"
        )


def get_expected_reports(batch_ids: Collection[str]) -> set[ReportInstance]:
    """Return every report that must exist once these batches are complete."""
    batch_reports = {
        ReportInstance(report, batch) for report in BATCH_REPORTS for batch in batch_ids
    }
    return batch_reports | {ReportInstance(HISTORICAL, None)} if batch_ids else set()


@dataclass(frozen=True)
class Inventory:
    """The batches that have a clean folder, and the published reports. Holds only a few entries per batch."""

    clean_folders: frozenset[str]
    editions: frozenset[ReportInstance]

    @classmethod
    def of_lake(cls, lake: Lake) -> Self:
        """Build the inventory by listing the lake's storage."""
        candidates = [ReportInstance(HISTORICAL, None)] + [
            ReportInstance(report, unquote(name))
            for report in BATCH_REPORTS
            for name in lake.storage.subfolders(lake.report_folder(report))
        ]
        published = (instance for instance in candidates if instance.is_in(lake))
        return cls(frozenset(lake.clean.batches()), frozenset(published))

    @classmethod
    def from_listing(cls, listing_df: DataFrame, root: str) -> Self:
        """Build the inventory from a listing (``stored_path``, ``is_folder``) of another store, e.g. for a migration.

        Paths must match exactly, which excludes staging folders, backups and partially written reports.
        """
        path_col = F.col("stored_path")
        batch_pattern = "([^/]+)"
        prefix = re.escape(f"{root}/{REPORTS_FOLDER}")
        patterns = {
            **{
                report: f"{prefix}/{report.name}/{batch_pattern}/{re.escape(report.text_file)}"
                for report in BATCH_REPORTS
            },
            HISTORICAL: f"{prefix}/{HISTORICAL.name}/(){re.escape(HISTORICAL.text_file)}",
        }
        clean_folder_pattern = f"{re.escape(root)}/{CLEAN_FOLDER}/{batch_pattern}"
        is_report = path_col.rlike(rf"\A({'|'.join(patterns.values())})\z")
        is_clean_folder = F.col("is_folder") & path_col.rlike(
            rf"\A{clean_folder_pattern}\z"
        )
        paths = [
            row.stored_path
            for row in listing_df.filter(is_report | is_clean_folder).collect()
        ]

        def extract_batch_ids(pattern: str) -> list[str]:
            return [
                match[1] for path in paths if (match := re.fullmatch(pattern, path))
            ]

        instances = (
            ReportInstance(report, batch or None)
            for report in patterns
            for batch in extract_batch_ids(patterns[report])
        )
        return cls(
            frozenset(extract_batch_ids(clean_folder_pattern)), frozenset(instances)
        )


def count_published_rows(
    lake: Lake, instances: Collection[ReportInstance]
) -> DataFrame:
    """Return ``report``, ``batch_id`` and ``data_rows`` (the main CSV's row count) for each report instance."""
    return _aggregate_published_reports(
        lake, instances, _read_rows_with_count_expr, "data_rows"
    )


def read_published_metrics(
    lake: Lake, instances: Collection[ReportInstance]
) -> DataFrame:
    """Return ``report``, ``batch_id`` and ``published_figure`` (the metric in its files) for each report instance.

    The metric is the rule count for recommendations, the number of tested recommendations for the evaluation,
    and the order count for the two sales reports.
    """
    return _aggregate_published_reports(
        lake, instances, _read_rows_with_metric_expr, "published_figure"
    )


def _read_rows_with_count_expr(
    lake: Lake, report: ReportType, folders: list[str]
) -> tuple[DataFrame, Column]:
    paths = [f"{folder}/{report.main_csv}" for folder in folders]
    return read_report_csv(lake.spark, paths, "cell string"), F.count("*")


def _read_rows_with_metric_expr(
    lake: Lake, report: ReportType, folders: list[str]
) -> tuple[DataFrame, Column]:
    if report == RECOMMENDATIONS:
        return _read_rows_with_count_expr(lake, report, folders)
    if report == EVALUATION:
        csv_schema = "method string, train_batch string, eval_batch string, rules bigint, tested bigint"
        paths = [f"{folder}/{report.main_csv}" for folder in folders]
        return read_report_csv(lake.spark, paths, csv_schema), F.max("tested")
    # Use only the first matching line, since names in the report's later tables can contain arbitrary text.
    lines_df = lake.spark.read.text(
        [f"{folder}/{report.text_file}" for folder in folders]
    )
    # Cast only matching lines, since try_cast throws and catches an exception for every unparseable value.
    order_count = F.when(
        F.col("value").rlike(_ORDERS_LINE_PATTERN),
        F.regexp_extract("value", _ORDERS_LINE_PATTERN, 1).try_cast("long"),
    )
    position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return lines_df.filter(order_count.isNotNull()).select(
        "*", "_metadata", position.alias("place")
    ), F.min_by(order_count, "place")


def _aggregate_published_reports(
    lake: Lake,
    instances: Collection[ReportInstance],
    read_report: Callable[[Lake, ReportType, list[str]], tuple[DataFrame, Column]],
    metric_name: str,
) -> DataFrame:
    """Aggregate each report instance's files (0 if empty). ``read_report`` returns the rows and aggregate expression."""
    metrics = dict.fromkeys(instances, 0)
    folder_col = F.substring_index(
        F.substring_index(F.col("_metadata.file_path"), "/", -3), "/", 1
    ).alias("folder")
    for report in {instance.report for instance in instances}:
        folders = [
            lake.report_folder(*instance)
            for instance in instances
            if instance.report == report
        ]
        report_df, agg_expr = read_report(lake, report, folders)
        folder_metrics_df = report_df.groupBy(folder_col).agg(agg_expr)
        for folder, metric in folder_metrics_df.withColumn(
            "folder", F.url_decode("folder")
        ).collect():
            metrics[
                ReportInstance(
                    report, None if report == HISTORICAL else unquote(folder)
                )
            ] = metric
    rows = [(report.name, batch, metric) for (report, batch), metric in metrics.items()]
    return create_small_df(
        lake.spark, rows, f"report string, batch_id string, {metric_name} bigint"
    )
