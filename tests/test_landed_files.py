"""Tests for reading on-disk CSV files from a landing zone."""

import gzip

import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    HEADER,
    override_conf,
    make_csv_line,
    write_landing_file,
    local_path,
    values,
)
from tillroll.operators.landing import load_records, run_preflight
from tillroll.sources.landed_files import read_landing
from tillroll.sources.scratch import get_shared_folder


def read_lake_landing(lake, *paths, **options):
    return read_landing(
        lake.spark, paths or [lake.landing_zone], lake.landing_zone, **options
    )


def collect_file_verdicts(landing):
    rows = run_preflight(landing).collect()
    return {
        row.file_path.rpartition("/")[2]: (row.batch_id, row.line_count, row.verdict)
        for row in rows
    }


def test_line_numbers_are_preserved_across_input_splits(lake):
    lines_by_path = {
        write_landing_file(lake, f"2026-W01/{name}.csv", *lines): [HEADER, *lines]
        for name, count in (("long", 3000), ("longer", 5000), ("short", 3))
        for lines in [[f"{name} {i}" if (i + 1) % 50 else "" for i in range(count)]]
    }
    with override_conf(
        lake.spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        landing = read_lake_landing(lake)
    assert landing.lines.rdd.getNumPartitions() > len(lines_by_path)
    assert values(
        landing.lines.join(landing.files, "file_id"),
        "file_path",
        "line_no",
        "line_text",
    ) == sorted(
        (path, line_no, line)
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, 1)
    )


def test_every_non_header_line_is_loaded_as_a_row(lake):
    lines = [
        HEADER,
        make_csv_line(product_name='Pen, blue "XL"'),
        "",
        HEADER.upper(),
        f"{make_csv_line()},extra",
        'o2,"cut',
    ]
    path = local_path(lake.landing_zone) / "2026-W01" / "from_windows.csv.gz"
    path.parent.mkdir(parents=True)
    path.write_bytes(gzip.compress("\r\n".join(lines).encode("utf-8-sig")))

    records_df = load_records(read_lake_landing(lake, f"file://{path}"))

    assert values(records_df, "row_no", "transaction_id", "product_name", "rating") == [
        (2, "t1", 'Pen, blue "XL"', "4.5"),
        (3, None, None, None),
        (5, "t1", "Pen", "4.5"),
        (6, "cut", None, None),
    ]


def test_unsafe_files_are_listed_but_never_opened(lake):
    for name in ("2026-W01/good.csv", "2026-W01/a copy.csv", "inbox/undated.csv"):
        write_landing_file(lake, name, make_csv_line())
    write_landing_file(lake, "2026-W01/header_only.csv")
    traversal_path = write_landing_file(
        lake, "../private/2026-W01/escaping.csv", make_csv_line()
    )

    landing = read_lake_landing(
        lake, f"{lake.landing_zone}/", traversal_path, f"{lake.root}/private"
    )

    assert collect_file_verdicts(landing) == {
        "good.csv": ("2026-W01", 2, "accepted"),
        "a copy.csv": ("2026-W01", 0, "bad_characters"),
        "undated.csv": (None, 2, "no_batch_id"),
        "header_only.csv": ("2026-W01", 1, "too_short"),
        "escaping.csv": ("2026-W01", 0, "traversal"),
        "private": (None, 0, "outside_landing_zone"),
    }


def test_only_marker_files_and_incomplete_uploads_are_skipped(lake):
    for name in (
        "_trial/2026-W01/found.csv",
        "2026-W01/_SUCCESS",
        "2026-W01/_temporary/0/a.csv",
        ".upload/b.csv",
    ):
        write_landing_file(lake, name, make_csv_line())
    assert collect_file_verdicts(read_lake_landing(lake)) == {
        "found.csv": ("2026-W01", 2, "accepted")
    }


def test_hidden_files_are_read_like_regular_files(lake):
    paths = [
        write_landing_file(lake, f"2026-W01/{name}", make_csv_line(), "")
        for name in (".dotted.csv", "_late.csv", "a.csv")
    ]
    expected = [(path, row_no) for path in paths for row_no in (2, 3)]
    assert (
        values(load_records(read_lake_landing(lake)), "source_file", "row_no")
        == expected
    )


def test_hidden_files_are_validated_and_read_without_copying(lake, monkeypatch):
    # These files, including the corrupt one, are synthetic test data.
    folder = local_path(
        write_landing_file(lake, "2026-W01/_Late.csv", make_csv_line())
    ).parent
    (folder / "_packed.CSV.GZ").write_bytes(
        gzip.compress(f"{HEADER}\n{make_csv_line()}\n".encode())
    )
    (folder / "_broken.csv.gz").write_bytes(b"not compressed at all")
    (folder / ".letter.txt").write_text("Dear shop,\nno\norders\n")
    source_contents = {file.read_bytes() for file in folder.iterdir()}
    shared_folder = local_path(get_shared_folder(lake.spark))
    original_read_text = DataFrameReader.text
    copies = []
    existing_paths = set(shared_folder.rglob("*"))

    def read_text_spy(reader, paths):
        new_files = {
            file
            for extension in ("csv", "gz", "txt")
            for file in shared_folder.rglob(f"*.{extension}")
        } - existing_paths
        copies.extend(
            file for file in new_files if file.read_bytes() in source_contents
        )
        return original_read_text(reader, paths)

    monkeypatch.setattr(DataFrameReader, "text", read_text_spy)
    assert collect_file_verdicts(read_lake_landing(lake)) == {
        "_Late.csv": ("2026-W01", 2, "accepted"),
        "_packed.CSV.GZ": ("2026-W01", 2, "accepted"),
        "_broken.csv.gz": ("2026-W01", 0, "unreadable"),
        ".letter.txt": ("2026-W01", 3, "bad_header"),
    }
    assert not copies


def test_unreadable_files_are_rejected_without_blocking_other_files(lake):
    # These corrupt files are synthetic test data.
    folder = local_path(
        write_landing_file(lake, "2026-W01/good.csv", make_csv_line())
    ).parent
    gzip_bytes = gzip.compress(
        "\n".join(
            [HEADER, *(make_csv_line(order_id=str(n)) for n in range(50_000))]
        ).encode()
    )
    (folder / "cut_short.csv.gz").write_bytes(gzip_bytes[:-2000])
    (folder.parent / "notes.gz").write_bytes(b"not compressed at all")
    (folder / "letter.txt").write_text("Dear shop,\nhere\nare\nno orders\n")

    landing = read_lake_landing(lake)

    assert collect_file_verdicts(landing) == {
        "good.csv": ("2026-W01", 2, "accepted"),
        "cut_short.csv.gz": ("2026-W01", 0, "unreadable"),
        "notes.gz": (None, 0, "unreadable"),
        "letter.txt": ("2026-W01", 4, "bad_header"),
    }
    assert landing.lines.count() == 2


def test_explicit_batch_id_applies_only_to_paths_without_one(lake):
    write_landing_file(lake, "2026-W01/dated.csv", make_csv_line())
    write_landing_file(lake, "inbox/undated.csv", make_csv_line())
    assert collect_file_verdicts(read_lake_landing(lake, batch_id="2026w7")) == {
        "dated.csv": ("2026-W01", 2, "accepted"),
        "undated.csv": ("2026-W07", 2, "accepted"),
    }


def test_files_are_not_read_unless_batch_is_due(lake):
    write_landing_file(lake, "2026-W01/done.csv", make_csv_line())
    write_landing_file(lake, "2026-W02/due.csv", make_csv_line())
    write_landing_file(lake, "2026-W03.csv", make_csv_line())
    assert collect_file_verdicts(
        read_lake_landing(lake, is_due=lambda batch: batch == "2026-W02")
    ) == {
        "2026-W01": ("2026-W01", 0, "not_opened"),
        "due.csv": ("2026-W02", 2, "accepted"),
        "2026-W03.csv": ("2026-W03", 0, "not_opened"),
    }


def test_folder_with_ambiguous_batch_path_is_not_pruned(lake):
    write_landing_file(lake, "2026-W02/2026-W01/misfiled.csv", make_csv_line())
    landing = read_lake_landing(
        lake, batch_id="2026-W02", is_due=lambda batch: batch == "2026-W02"
    )
    assert collect_file_verdicts(landing) == {
        "misfiled.csv": ("2026-W02", 2, "accepted")
    }


def test_missing_path_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError):
        read_lake_landing(lake, f"{lake.landing_zone}/2026-W01")
