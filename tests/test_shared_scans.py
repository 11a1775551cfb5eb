"""Tests that weekly run metrics computed from a shared scan match those from separate scans."""

from tests.support import HEADER, make_csv_line, values, write_parquet
from tillroll.operators.landing import (
    Landing,
    accepted_files,
    count_records,
    run_preflight,
    run_quick_preflight,
    with_line_stats,
)
from tillroll.operators.lookups import materialise_with_size
from tillroll.plans.weekly_run import process_batches
from tillroll.schema import DIGESTS, LANDING_FILES, LANDING_LINES
from tillroll.sources.scratch import create_small_df


def capture_plans(spark, monkeypatch):
    """Return a list that records the optimised plan of every subsequent collect or checkpoint."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().optimizedPlan().toString()
        ) or action(df)

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return plans


def round_trip_parquet(spark, path, rows, schema):
    write_parquet(
        path, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.read.parquet(str(path))


def make_landing(spark, folder, weeks, lines):
    files = [
        (file_id, f"/raw/{week}/{file_id}.csv") for file_id, week in enumerate(weeks)
    ]
    lines = round_trip_parquet(spark, folder / "lines.parquet", lines, LANDING_LINES)
    return Landing(create_small_df(spark, files, LANDING_FILES), lines, "/raw")


def make_customer_id_rows(**batches):
    return [
        ("customer_id", value, None, None, batch)
        for batch, ids in batches.items()
        for value in ids
    ]


def test_run_scans_landing_lines_once_for_counts_and_once_for_cleaning(
    lake, tmp_path, monkeypatch
):
    lines = HEADER, make_csv_line(), HEADER, make_csv_line(), ""
    landing = make_landing(
        lake.spark, tmp_path, ["2026-W01"], [(0, *line) for line in enumerate(lines, 1)]
    )
    plans = capture_plans(lake.spark, monkeypatch)
    outcomes = process_batches(lake, landing)
    assert (
        "".join(plans).count("Relation [file_id")
        - "".join(plans).count("LocalRelation [file_id")
        == 2
    )
    assert values(outcomes, "status", "input_records", "clean_records") == [
        ("SUCCESS", 3, 1)
    ]
    assert values(
        lake.ledger.read(), "line_count", "header_lines", "duplicate_records"
    ) == [(5, 2, 1)]


def test_precomputed_line_stats_give_same_preflight_results_and_counts(spark, tmp_path):
    # Synthetic edge cases: nulls, a duplicate line, only headers, a single line, a wrong header and an empty file.
    lines = [
        (0, 1, HEADER),
        (0, 2, "x"),
        (0, 2, "x"),
        (0, 3, None),
        (0, None, "x"),
        (0, 4, ""),
        (None, 2, "x"),
    ]
    lines += [
        (1, 1, HEADER),
        (1, 2, HEADER),
        (2, 1, HEADER),
        (3, 1, "a,b"),
        (3, 2, "x"),
        (5, 3, "x"),
    ]
    landing = make_landing(
        spark, tmp_path, [f"2026-W0{week}" for week in range(1, 7)], lines
    )
    landing_with_stats = with_line_stats(landing)
    assert values(run_preflight(landing_with_stats)) == values(run_preflight(landing))
    assert values(run_quick_preflight(landing_with_stats)) == values(
        run_quick_preflight(landing)
    )
    accepted = materialise_with_size(accepted_files(landing_with_stats))
    for line_stats in (None, landing_with_stats.tallies):
        assert values(count_records(landing.lines, accepted, line_stats)) == [
            ("2026-W01", 4),
            ("2026-W02", 0),
        ]
