"""Tests for batch folders, the catalog table, change logs and intermediate results."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import TEXTS
from tests.support import (
    make_df,
    local_path,
    read_lines,
    make_registry_row,
    make_sale,
    values,
)
from tillroll.plans.attempts import upsert_registry
from tillroll.plans.repair import deduplicate_history
from tillroll.schema import (
    LONG,
    REGISTRY,
    REGISTRY_UPDATES,
    TEXT,
    TRANSACTIONS,
    columns,
)
from tillroll.settings import SettingError
from tillroll.sources.change_log import (
    AppendLog,
    CounterLog,
    UpsertLog,
    build_key_range_filter,
)
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import (
    materialise,
    new_scratch_path,
    get_shared_folder,
    create_small_df,
)
from tillroll.sources.storage import Storage
from tillroll.sources.text_table import read_text_table, write_text_table

COUNTS_SCHEMA = columns(key=TEXT, count=LONG)


def with_failing_column(df, column):
    return df.withColumn(column, F.raise_error(F.lit("made to fail")).cast("string"))


def test_failed_publish_restores_previous_folder(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    storage.write_line(f"{tmp_path}/report/part-0", "previous")
    with pytest.raises(Py4JJavaError, match="never_staged"):
        storage.publish(f"{tmp_path}/never_staged", f"{tmp_path}/report")
    assert read_lines(tmp_path / "report") == ["previous"]


def test_lake_without_metadata_initialises_partitions_from_successful_batches(lake):
    lake.clean.replace(
        make_df(lake.spark, [make_sale(), make_sale(batch_id="2026-W02")])
    )
    lake.registry.write(
        make_df(
            lake.spark,
            [make_registry_row("2026-W01"), make_registry_row("2026-W02", "RUNNING")],
            REGISTRY,
        )
    )
    assert lake.open_table().partitions() == ["2026-W01"]


def test_table_name_must_be_valid_identifier(spark, tmp_path):
    # Synthetic SQL injection attempt.
    with pytest.raises(SettingError):
        Lake(spark, str(tmp_path), "sales; DROP TABLE sales")


def test_text_table_round_trips_with_one_line_per_row(spark, tmp_path):
    texts = [*TEXTS, '"', "\x00", "\ufeffstart", "#", "\\", "N"]
    df = make_df(
        spark,
        [
            make_sale(order_id=text, city=text, unit_price=1e-9, rating=None)
            for text in texts * 2
        ],
    )

    table = write_text_table(df, str(tmp_path))

    assert values(read_text_table(spark, table)) == values(df)
    assert [
        line.count("\t") for line in read_lines(tmp_path / "batch_id=2026-W01")
    ] == [15] * 2 * len(texts)


def test_upsert_log_keeps_latest_row_across_compactions_and_replays(spark, tmp_path):
    log = UpsertLog(spark, str(tmp_path), COUNTS_SCHEMA, keys=["key"], fold_every=2)
    for version, change in enumerate(
        [[("a", 1), (None, 1)], [("a", 2)], [("b", 3)], [(None, 4)], [("b", 5)]]
    ):
        log.write(create_small_df(spark, change, COUNTS_SCHEMA), version)
    log.write(create_small_df(spark, [("replayed", 9)], COUNTS_SCHEMA), 4)
    assert values(log.read()) == [(None, 4), ("a", 2), ("b", 5)]
    assert values(log.read(before=3)) == [(None, 1), ("a", 2), ("b", 3)]
    with pytest.raises(FileNotFoundError, match="version=5"):
        log.write(create_small_df(spark, [("after a gap", 1)], COUNTS_SCHEMA), 6)


def test_compaction_rewrites_only_changes_since_last_compaction_of_same_tier(
    spark, tmp_path
):
    log = AppendLog(spark, str(tmp_path), COUNTS_SCHEMA, fold_every=3)
    for number in range(13):
        log.write(create_small_df(spark, [("a", number)], COUNTS_SCHEMA))
    assert values(log.read()) == [("a", number) for number in range(13)]
    version_counts = values(
        spark.read.parquet(str(tmp_path)).groupBy("version").count()
    )
    assert [row_count for _, row_count in version_counts] == [
        1,
        1,
        3,
        1,
        1,
        3,
        1,
        1,
        9,
        1,
        1,
        3,
        1,
    ]


def test_log_cleanup_deletes_only_own_compacted_versions_and_keeps_latest_replayable(
    spark, tmp_path
):
    previous_log, log = (
        AppendLog(spark, str(tmp_path), COUNTS_SCHEMA, fold_every=3, tidy=True)
        for _ in range(2)
    )
    for number in range(12):
        (log if number else previous_log).write(
            create_small_df(spark, [("a", number)], COUNTS_SCHEMA)
        )
    assert (log.read().count(), log.read(before=11).count()) == (12, 11)
    assert {path.name for path in tmp_path.iterdir()} == {
        f"version={version}" for version in (0, 8, 9, 10, 11)
    }


def test_key_range_filter_is_pushed_down_and_not_widened_by_placeholder(
    spark, tmp_path, capsys
):
    log = AppendLog(spark, str(tmp_path), COUNTS_SCHEMA, sort_by=["key"])
    log.write(
        create_small_df(
            spark,
            [("0", 0), *((f"t{number}", number) for number in range(100, 200))],
            COUNTS_SCHEMA,
        )
    )
    incoming_df = create_small_df(
        spark, [("t199", 1), ("0", 1), ("t197", 1)], COUNTS_SCHEMA
    )
    filtered_df = log.read().filter(build_key_range_filter(incoming_df, "key"))
    assert values(filtered_df, "count") == [(0,), (197,), (198,), (199,)]
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(key,t197)" in capsys.readouterr().out


def test_counter_log_sums_deltas_and_drops_zero_counts(spark, tmp_path):
    log = CounterLog(spark, str(tmp_path), COUNTS_SCHEMA, counter="count")
    before, after = (
        create_small_df(spark, rows, COUNTS_SCHEMA)
        for rows in ([("a", 1), ("b", 2)], [("b", 5), ("c", 1)])
    )
    log.write(before)
    log.write(log.difference(after, before))
    assert values(log.read()) == values(after)


def test_registry_upsert_is_idempotent_and_atomic(lake):
    lake.registry.write(
        make_df(
            lake.spark,
            [make_registry_row("2026-W01"), make_registry_row("2026-W02")],
            REGISTRY,
        )
    )
    changes = [
        make_registry_row("2026-W02", "FAILED", update_no=8, end_time=None),
        make_registry_row("2026-W02", update_no=7),
    ]
    updates = make_df(lake.spark, changes, REGISTRY_UPDATES)
    merged = values(upsert_registry(lake, updates))
    assert merged == values(
        make_df(lake.spark, [make_registry_row("2026-W01"), changes[0]], REGISTRY)
    )

    assert values(upsert_registry(lake, updates)) == merged
    with pytest.raises(PySparkException, match="made to fail"):
        upsert_registry(lake, with_failing_column(updates, "status"))
    assert values(lake.registry.read()) == merged


def test_materialise_checkpoints_to_shared_folder(spark):
    shared_dir = local_path(get_shared_folder(spark))
    checkpoint_dir = local_path(spark.sparkContext.getCheckpointDir())
    before = set(checkpoint_dir.iterdir())
    df = materialise(spark.range(3))
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert set(checkpoint_dir.iterdir()) - before
    assert df.count() == 3


def test_shared_folder_uses_session_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(session, "lake").startswith(f"{tmp_path}/lake-")
