"""Tests for CLI output and exit codes."""

import pytest

from tests.awkward import generate_edge_case_tables, write_export
from tests.support import (
    make_csv_line,
    write_landing_file,
    local_path,
    read_csv,
    read_lines,
    make_registry_row,
    make_sale,
    values,
)
from tillroll.cli import main
from tillroll.schema import FIELDS, REGISTRY


@pytest.fixture
def run(lake, capsys):
    """Provide a function that runs a subcommand on the lake and returns its exit code and stdout without spaces."""

    def run_command(*arguments):
        exit_code = main([*arguments, "--lake", lake.root])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_batch_is_processed_listed_and_validated(lake, run):
    path = write_landing_file(
        lake,
        "inbox/orders.csv",
        make_csv_line(),
        make_csv_line(transaction_id="t2", product_id="p2"),
        "",
    )
    assert run("process", path)[0] == 1

    exit_code, output = run("process", path, "--batch", "2026_w5")
    assert exit_code == 0
    assert {"Accounting:PASS", "Validation:PASS", "Rules:2"} <= set(output.splitlines())

    assert "|2026-W05|SUCCESS|3|2|1|" in run("status")[1]
    exit_code, output = run("validate")
    assert (exit_code, "|overview|NULL|2|4|20.0|1|2|" in output) == (0, True)
    assert [
        run(command)[0] for command in ("resume", "rebuild-reports", "audit-reports")
    ] == [0, 0, 0]

    assert run("report", "recommendations", "--min-pair-count", "2")[0] == 0
    assert (
        len(
            read_csv(
                f"{lake.root}/reports/recommendations/2026-W05/recommendations.csv"
            )
        )
        == 1
    )


def test_rejected_file_is_recorded_in_ledger_and_fails_command_but_not_batch(
    lake, run, caplog
):
    write_landing_file(lake, "2026-W01/a.csv", make_csv_line(), "")
    write_landing_file(
        lake, "2026-W01/_late.csv", make_csv_line(), make_csv_line(transaction_id="t2")
    )
    # This corrupt file is synthetic test data.
    (local_path(lake.landing_zone) / "notes.gz").write_bytes(b"not compressed at all")

    assert [run("process")[0] for _ in range(2)] == [1, 1]

    assert "notes.gz': unreadable" in caplog.text
    assert "|2026-W01|SUCCESS|4|2|2|" in run("status")[1]
    assert [
        line.partition("/raw/")[2]
        for line in run("ledger")[1].splitlines()
        if "/raw/" in line
    ] == [
        "notes.gz|NULL|0|unreadable|refused|NULL|NULL|NULL|NULL|",
        "2026-W01|2026-W01|0|not_opened|passed_over|NULL|NULL|NULL|NULL|",
        "2026-W01/_late.csv|2026-W01|3|accepted|cleaned|1|2|0|0|",
        "2026-W01/a.csv|2026-W01|3|accepted|cleaned|1|0|1|1|",
    ]


def test_export_is_imported_validated_and_written_as_text(lake, run, tmp_path):
    assert (
        run("import", write_export(tmp_path / "export", generate_edge_case_tables()))[0]
        == 0
    )
    assert run("sync-partitions") == (0, "Dropped:2026-W06\n")
    assert run("validate")[0] == 1
    exit_code, output = run("resume")
    assert (exit_code, "NO_INPUT" in output) == (1, True)
    assert run("export-text", str(tmp_path / "text"))[0] == 0
    assert len(read_lines(tmp_path / "text" / "batch_id=2026-W09")) == 3


def test_import_text_migrates_text_file_deployment(lake, run, tmp_path):
    def to_tsv_line(row, columns):
        return "\t".join(
            "" if row[column] is None else str(row[column]) for column in columns
        )

    clean_row = make_sale(product_name='"Pen", 12\\', city="", rating=None)
    registry_row = make_registry_row("2026-W01", clean_records=1)
    files = {
        "clean/2026-W01/part-0": to_tsv_line(clean_row, FIELDS),
        "reject/2026-W01/invalid/part-0": "\t" * 15,
        "reject/2026-W01/duplicates/part-0": to_tsv_line(clean_row, FIELDS),
        "batches.tsv": "\t".join(REGISTRY.names)
        + "\n"
        + to_tsv_line(registry_row, REGISTRY.names),
    }
    for name, text in files.items():
        lake.storage.write_line(f"{tmp_path}/old/{name}", text)

    assert run("import-text", f"{tmp_path}/old", f"{tmp_path}/old/batches.tsv")[0] == 0

    assert [row.asDict() for row in lake.transactions().collect()] == [clean_row]
    assert [row.asDict() for row in lake.registry.read().collect()] == [registry_row]
    quarantined_df = lake.quarantined(["2026-W01"])
    assert values(quarantined_df, "reject_kind", "quantity_str") == [
        ("duplicates", "2"),
        ("invalid", ""),
    ]


def test_query_writes_full_result(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "historical_totals",
                sample_dir,
                "--output",
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "totals")).first().total_batches > 1


@pytest.mark.parametrize(
    "arguments",
    [
        ["process", "--batch", "2026-W100"],
        ["process", "--min-confidence", "10"],
        ["status", "--table", "not a name"],
        ["report", "monthly"],
    ],
)
def test_invalid_arguments_exit_with_code_2(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
