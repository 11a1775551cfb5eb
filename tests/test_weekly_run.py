"""End-to-end tests of the weekly run on real files: outcomes, reruns and recovery after an interruption."""

import pytest

from tests.support import (
    with_fresh_table_name,
    make_csv_line,
    write_landing_file,
    get_file_mtimes,
    make_df,
    local_path,
    read_csv,
    make_registry_row,
    values,
)
from tillroll.plans import weekly_run
from tillroll.schema import REGISTRY
from tillroll.sources.inventory import ReportInstance, Inventory, get_expected_reports
from tillroll.sources.lake import EVALUATION, HISTORICAL, Lake

COUNT_COLUMNS = (
    "batch_id",
    "status",
    "input_records",
    "clean_records",
    "rejected_records",
)


class SimulatedKill(BaseException):
    """Simulates a process kill that stops the run before it can record any state."""


def write_weekly_file(lake, batch_id):
    """Write a landing file with a two-product order, a duplicate and an invalid row."""
    second_product = make_csv_line(transaction_id="t2", product_id="p2")
    return write_landing_file(
        lake,
        f"{batch_id}/week.csv",
        make_csv_line(),
        second_product,
        make_csv_line(),
        make_csv_line(quantity="0"),
    )


def process_landing_zone(lake):
    return weekly_run.process_paths(lake, [lake.landing_zone])


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    write_weekly_file(lake, "2026-W01")
    write_landing_file(lake, "2026-W02/week.csv", make_csv_line(order_id=""))
    write_weekly_file(lake, "2026-W03")
    return lake, process_landing_zone(lake)


def test_batches_after_failure_still_run_and_train_on_earlier_successful_batch(
    first_run,
):
    lake, outcomes = first_run
    assert values(outcomes) == [
        ("2026-W01", "process", "SUCCESS", 4, 2, 1, 1, 20.0, 2, None, 0, 0),
        ("2026-W02", "process", "FAILED", 1, 0, 1, 0, None, None, None, None, None),
        ("2026-W03", "process", "SUCCESS", 4, 2, 1, 1, 20.0, 2, "2026-W01", 2, 2),
    ]
    assert values(lake.registry.read(), *COUNT_COLUMNS, "error_message") == [
        ("2026-W01", "SUCCESS", 4, 2, 2, "NONE"),
        ("2026-W02", "FAILED", 1, 0, 1, "No clean rows"),
        ("2026-W03", "SUCCESS", 4, 2, 2, "NONE"),
    ]


def test_successful_batches_have_partitions_and_all_reports(first_run):
    lake, _ = first_run
    assert lake.table.partitions() == ["2026-W01", "2026-W03"]
    assert Inventory.of_lake(lake).editions == get_expected_reports(
        ["2026-W01", "2026-W03"]
    )


def test_quarantined_rows_include_source_file_and_row_number(first_run):
    lake, _ = first_run
    path = str(local_path(lake.landing_zone) / "2026-W01" / "week.csv")
    assert values(
        lake.quarantined(["2026-W01"]), "reject_kind", "source_file", "row_no"
    ) == [
        ("duplicates", path, 4),
        ("invalid", path, 5),
    ]


def test_rerun_builds_only_missing_outputs(first_run):
    lake, _ = first_run
    missing_report = ReportInstance(EVALUATION, "2026-W03")
    lake.storage.set_aside(lake.report_folder(*missing_report))
    clean_mtimes = get_file_mtimes(lake.clean.path)
    report_mtimes = get_file_mtimes(f"{lake.root}/reports")

    outcomes = process_landing_zone(lake)

    assert values(outcomes, "batch_id", "action", "status", "input_records") == [
        ("2026-W01", "skip", "SUCCESS", None),
        ("2026-W02", "retry", "FAILED", 1),
        ("2026-W03", "skip", "SUCCESS", None),
    ]
    assert missing_report.is_in(lake)
    assert get_file_mtimes(lake.clean.path) == clean_mtimes
    assert get_file_mtimes(f"{lake.root}/reports") == report_mtimes | get_file_mtimes(
        lake.report_folder(*missing_report)
    )


def test_successful_batch_missing_clean_folder_is_reported_as_inconsistent(lake):
    lake.registry.write(make_df(lake.spark, [make_registry_row("2026-W01")], REGISTRY))
    write_weekly_file(lake, "2026-W01")
    lake.open_table()
    mtimes_before = get_file_mtimes(lake.root)
    assert values(process_landing_zone(lake), "action", "status") == [
        ("inconsistent", "ERROR")
    ]
    assert get_file_mtimes(lake.root) == mtimes_before | get_file_mtimes(
        lake.ledger.path
    )
    assert values(lake.ledger.read(), "outcome") == [("passed_over",)]


def test_exception_in_one_batch_does_not_fail_other_batches(lake, monkeypatch):
    for week in ("2026-W01", "2026-W02"):
        write_weekly_file(lake, week)
    original_register = weekly_run.register_batches

    def failing_register(target, counts):
        if "2026-W01" in counts:
            raise OSError("made to fail")
        return original_register(target, counts)

    monkeypatch.setattr(weekly_run, "register_batches", failing_register)

    assert values(process_landing_zone(lake), "batch_id", "status") == [
        ("2026-W01", "FAILED"),
        ("2026-W02", "SUCCESS"),
    ]
    assert lake.table.partitions() == ["2026-W02"]


def test_new_batch_does_not_read_earlier_transactions(lake):
    write_weekly_file(lake, "2026-W01")
    process_landing_zone(lake)
    # Deliberately corrupt these files so that any job that reads them fails.
    for part_file in local_path(lake.clean.folder("2026-W01")).glob("part-*"):
        part_file.write_text("not Parquet")
    write_weekly_file(lake, "2026-W02")

    outcomes = process_landing_zone(with_fresh_table_name(lake)).filter(
        "batch_id = '2026-W02'"
    )

    assert values(outcomes, "status", "train_batch", "hits") == [
        ("SUCCESS", "2026-W01", 2)
    ]
    assert len(read_csv(f"{lake.report_folder(HISTORICAL)}/{HISTORICAL.main_csv}")) == 3
