"""Helpers for building small synthetic test inputs and comparing results."""

import csv
import io
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schema import FIELDS, RAW_ROWS, REGISTRY, TEXT, TRANSACTIONS, columns
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import create_small_df

HEADER = ",".join(FIELDS)

_DEFAULT_VALUES = (
    "o1",
    "t1",
    "c1",
    "2026-01-05",
    "p1",
    "Pen",
    "Office",
    2,
    5.0,
    10.0,
    "Card",
    34,
    "F",
    "Pune",
)
_DEFAULT_SALE = dict(zip(FIELDS, [*_DEFAULT_VALUES, "Completed", 4.5], strict=True))


def make_sale(**changes):
    """Build a transactions table row with optional field overrides."""
    return {**_DEFAULT_SALE, "batch_id": "2026-W01", **changes}


def make_raw_row(**changes):
    """Build a raw row from valid defaults with optional field overrides."""
    return {**{name: str(value) for name, value in make_sale().items()}, **changes}


def make_csv_line(**changes):
    """Build an input CSV record from valid defaults with optional field overrides."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        make_raw_row(**changes)[name] for name in FIELDS
    )
    return buffer.getvalue()


def make_registry_row(batch_id, status="SUCCESS", **changes):
    """Build a batch registry row with optional field overrides."""
    timestamps = "2026-01-12 08:00:00 UTC", "2026-01-12 09:00:00 UTC"
    field_values = (
        batch_id,
        f"/lake/raw/{batch_id}",
        *timestamps,
        0,
        0,
        0,
        status,
        "NONE",
    )
    return {**dict(zip(REGISTRY.names, field_values, strict=True)), **changes}


def baskets(*orders, batch_id="2026-W01"):
    """Build one sale per order item. Each order is an iterable of product IDs, such as ``"ab"``."""
    return [
        make_sale(
            batch_id=batch_id,
            order_id=f"o{order_index}",
            transaction_id=f"{batch_id}-{order_index}-{item_index}",
            product_id=product,
            product_name=product.upper(),
        )
        for order_index, order in enumerate(orders)
        for item_index, product in enumerate(order)
    ]


def make_df(spark, rows, schema=TRANSACTIONS):
    return create_small_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_raw_df(spark, rows):
    """Build a DataFrame of raw rows, with ``row_no`` defaulting to the 1-based input position."""
    schema = columns(
        **{field.name: field.dataType for field in RAW_ROWS}, source_file=TEXT
    )
    return make_df(
        spark, [{"row_no": row_no, **row} for row_no, row in enumerate(rows, 1)], schema
    )


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def local_path(uri):
    return Path(str(uri).removeprefix("file:"))


def with_fresh_table_name(lake):
    """Return a Lake with the same root and a new table name that is not registered in the catalog."""
    return Lake(lake.spark, lake.root, f"transactions_{uuid.uuid4().hex}")


def write_landing_file(lake, filename, *lines):
    """Write a CSV file with a header and the given lines to the landing zone, and return its path."""
    path = local_path(lake.landing_zone) / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)), encoding="utf-8")
    return str(path)


def read_lines(directory):
    """Read the lines of all text part files in a directory, in filename order."""
    part_files = sorted(local_path(directory).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def read_csv(directory):
    """Read the CSV part files in a directory and return one header followed by all records."""
    part_files = sorted(local_path(directory).glob("part-*"))
    tables = [
        list(csv.reader(io.StringIO(part_file.read_bytes().decode())))
        for part_file in part_files
    ]
    return [tables[0][0], *(record for table in tables for record in table[1:])]


def get_file_mtimes(directory):
    """Map every file in a directory tree to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in local_path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def override_conf(spark, conf):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def values(df, *column_names):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*column_names or "*").collect()), key=_row_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected, strict=True)
        if not all(map(_values_match, actual_row, expected_row))
    ] == []


def _row_sort_key(row):
    """Return a sort key that rounds floats so that floating-point noise does not affect row order."""
    exact_values = [
        (type(value).__name__, value) for value in row if not isinstance(value, float)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(got, due):
    if isinstance(got, float) and isinstance(due, float):
        return math.isclose(got, due, rel_tol=1e-12, abs_tol=1e-9)
    return type(got) is type(due) and got == due
