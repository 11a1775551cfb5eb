"""Tests that streaming jobs match the batch results with out-of-order input, multiple micro-batches and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import SCHEMAS, generate_edge_case_tables, write_export
from tests.support import (
    HEADER,
    assert_same_rows,
    baskets,
    make_csv_line,
    make_df,
    run_sql,
    values,
    write_parquet,
)
from tillroll import schema
from tillroll.operators.landing import accepted_files
from tillroll.operators.registry import latest_successful_batch
from tillroll.operators.rules import train_rules
from tillroll.queries import ingest_sql, streams_sql
from tillroll.sources.exported import ExportedTables
from tillroll.streaming.cleaning import (
    DeduplicationJob,
    InvalidRowQuarantineJob,
    LandingIngestJob,
)
from tillroll.streaming.rules import AssociationRulesJob, OrderRecommendationsJob
from tillroll.streaming.totals import (
    DailyCategorySalesJob,
    RegistryStateJob,
    WeeklyMetricsJob,
)

TABLES = generate_edge_case_tables(seed=2)


class FileStreamSource:
    """A Parquet streaming source that reads one file per micro-batch."""

    def __init__(self, spark, folder, source_schema):
        folder.mkdir()
        self._folder, self._schema = folder, source_schema
        stream_df = (
            spark.readStream.schema(source_schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )
        self.rows = stream_df.withColumn("source_file", F.lit(None).cast("string"))

    def add(self, rows):
        write_parquet(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            rows,
            self._schema,
        )


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return ExportedTables(
        spark, write_export(tmp_path_factory.mktemp("awkward"), TABLES)
    )


def run_with_crash_and_restart(spark, folder, table, make_job):
    """Run two of three micro-batches, delete the second one's commit to simulate a crash, then restart with the third."""
    rows = random.Random(1).sample(TABLES[table], len(TABLES[table]))
    source = FileStreamSource(spark, folder / "source", SCHEMAS[table])
    source.add(rows[0::3])
    source.add(rows[1::3])
    make_job(spark, str(folder / "job")).catch_up(source.rows)
    for commit_file in ("1", ".1.crc"):
        Path(folder, "job/progress/commits", commit_file).unlink()
    source.add(rows[2::3])
    restarted = make_job(spark, str(folder / "job"))
    restarted.catch_up(source.rows)
    return restarted


def assert_matches_sql(result, export, sql):
    columns, expected_rows = run_sql(export.folder, sql)
    assert expected_rows
    assert_same_rows(result.select(*columns).collect(), expected_rows)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            InvalidRowQuarantineJob,
            "raw_transactions",
            streams_sql.STREAM_INVALID_QUARANTINE,
            id="invalid rows",
        ),
        pytest.param(
            DeduplicationJob,
            "raw_transactions",
            streams_sql.STREAM_BEST_ROW_UPSERT,
            id="best rows",
        ),
        pytest.param(
            WeeklyMetricsJob,
            "loaded_transactions",
            streams_sql.STREAM_WEEKLY_TREND,
            id="weekly",
        ),
        pytest.param(
            DailyCategorySalesJob,
            "loaded_transactions",
            streams_sql.STREAM_DAILY_CATEGORY_SALES,
            id="daily",
        ),
        pytest.param(
            RegistryStateJob,
            "registry_updates",
            streams_sql.STREAM_REGISTRY_STATE,
            id="registry",
        ),
        pytest.param(
            AssociationRulesJob,
            "loaded_transactions",
            streams_sql.STREAM_ASSOCIATION_RULES,
            id="rules",
        ),
    ],
)
def test_stream_recovers_from_crash(strained, export, tmp_path, job, table, sql):
    assert_matches_sql(
        run_with_crash_and_restart(strained, tmp_path, table, job).read(), export, sql
    )


def test_recommendations_recover_from_crash(spark, export, tmp_path):
    static_inputs = train_rules(export.transactions()), latest_successful_batch(
        export.registry()
    )
    job = run_with_crash_and_restart(
        spark,
        tmp_path,
        "raw_transactions",
        lambda *args: OrderRecommendationsJob(*args, *static_inputs),
    )
    assert_matches_sql(job.read(), export, streams_sql.STREAM_ORDER_RECOMMENDATIONS)


def test_ingest_recovers_from_crash(spark, export, tmp_path):
    accepted = accepted_files(export.landing())
    job = run_with_crash_and_restart(
        spark,
        tmp_path,
        "landing_lines",
        lambda *args: LandingIngestJob(*args, accepted),
    )
    assert_matches_sql(job.accounts(), export, streams_sql.STREAM_LANDING_INGEST)
    assert_matches_sql(job.clean_rows(), export, ingest_sql.CLEAN_TRANSACTIONS)


def test_more_complete_duplicate_replaces_clean_row_and_redelivered_line_counts_once(
    spark, tmp_path
):
    file = {"file_id": 1, "file_path": "/lake/raw/2026-W01.csv", "batch_id": "2026-W01"}
    accepted = make_df(
        spark,
        [file],
        schema.columns(
            file_id=schema.LONG, file_path=schema.TEXT, batch_id=schema.TEXT
        ),
    )
    header, incomplete, complete = (
        {"file_id": 1, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(
            [HEADER, make_csv_line(rating=""), make_csv_line()], 1
        )
    )
    source = FileStreamSource(spark, tmp_path / "source", schema.LANDING_LINES)
    job = LandingIngestJob(spark, str(tmp_path / "job"), accepted)

    source.add([header, incomplete])
    assert values(job.catch_up(source.rows), "row_no", "route") == [(2, "clean")]
    source.add([complete])
    source.add([incomplete, complete])
    assert values(job.catch_up(source.rows), "row_no", "route") == [
        (2, "duplicate"),
        (3, "clean"),
    ]


def test_rule_is_removed_when_it_no_longer_qualifies(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "source", schema.TRANSACTIONS)
    job = AssociationRulesJob(spark, str(tmp_path / "job"))
    lines = baskets("ab", *"a" * 10, *"b" * 10)

    source.add(lines[:2])
    assert values(job.catch_up(source.rows), "product_a_id", "product_b_id") == [
        ("a", "b"),
        ("b", "a"),
    ]
    source.add(lines)
    assert job.catch_up(source.rows).isEmpty()


def test_long_running_stream_uses_rocksdb_state_store_and_prunes_old_versions(
    spark, export, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    source = FileStreamSource(
        session, tmp_path / "source", SCHEMAS["loaded_transactions"]
    )
    for batch_indices in (range(2), range(2, 40)):
        for batch_index in batch_indices:
            source.add(TABLES["loaded_transactions"][batch_index::40])
        result = DailyCategorySalesJob(session, str(tmp_path / "job")).catch_up(
            source.rows
        )

    assert_matches_sql(result, export, streams_sql.STREAM_DAILY_CATEGORY_SALES)
    assert list(tmp_path.glob("job/progress/state/**/*.changelog"))
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
    versions = {
        int(path.name.partition("=")[2])
        for path in tmp_path.glob("job/table/version=*")
    }
    assert versions == {0, 1, *range(31, 40)}
