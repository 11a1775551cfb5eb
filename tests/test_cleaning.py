"""Test validation, deduplication and record reconciliation. The invalid rows are synthetic."""

import pytest

from tests.support import make_raw_row, make_raw_df, values
from tillroll.operators import cleaning

REJECTION_CASES = [
    ({}, []),
    ({"order_id": " \t"}, ["missing_order_id"]),
    (
        {"customer_id": None, "product_id": ""},
        ["missing_customer_id", "missing_product_id"],
    ),
    ({"order_id": "order_id"}, []),
    ({"transaction_date": "2026-02-31"}, []),
    ({"transaction_date": "2026-13-01"}, ["bad_date"]),
    ({"transaction_date": "2026-01-05 10:00"}, ["bad_date"]),
    ({"quantity": '"""2"""'}, []),
    ({"quantity": "0"}, ["bad_quantity"]),
    ({"quantity": "2.0"}, ["bad_quantity"]),
    ({"quantity": "99999999999"}, ["bad_quantity"]),
    ({"unit_price": "5."}, ["bad_unit_price"]),
    ({"total_amount": "0.00"}, ["bad_total_amount"]),
    ({"quantity": "1", "unit_price": "10.00", "total_amount": "10.01"}, []),
    (
        {"quantity": "1", "unit_price": "1.00", "total_amount": "1.01"},
        ["amount_mismatch"],
    ),
    ({"unit_price": "9" * 400, "total_amount": "9" * 400}, ["amount_mismatch"]),
    ({"customer_age": "old", "rating": "n/a"}, []),
]


def normalise_and_assess(spark, rows):
    return cleaning.with_quality_columns(cleaning.normalise(make_raw_df(spark, rows)))


def test_assigns_expected_rejection_reasons(spark):
    raw_df = make_raw_df(
        spark, [make_raw_row(**overrides) for overrides, _ in REJECTION_CASES]
    )
    reasons_by_row = dict(
        values(
            cleaning.with_rejection_reasons(cleaning.normalise(raw_df)),
            "row_no",
            "reasons",
        )
    )
    assert [
        (overrides, reasons_by_row.get(row_no, []))
        for row_no, (overrides, _) in enumerate(REJECTION_CASES, 1)
    ] == REJECTION_CASES


def test_deduplication_keeps_most_complete_then_earliest_valid_row(spark):
    rows = [
        make_raw_row(quantity="0"),
        make_raw_row(customer_age="", rating=""),
        make_raw_row(customer_age="old", rating="n/a"),
        make_raw_row(transaction_id=" t1\t"),
        make_raw_row(transaction_id="T1"),
        make_raw_row(batch_id="2026-W02", rating=None),
        make_raw_row(order_id=" ORDER_ID", transaction_id="Transaction_Id"),
    ]
    assert values(
        cleaning.assign_routes(normalise_and_assess(spark, rows)),
        "row_no",
        "route",
        "kept_row_no",
    ) == [
        (1, "invalid", None),
        (2, "duplicate", 3),
        (3, "clean", 3),
        (4, "duplicate", 3),
        (5, "clean", 5),
        (6, "clean", 6),
    ]
    deduplicated_df = cleaning.cast_to_schema(
        cleaning.deduplicate_valid_rows(normalise_and_assess(spark, rows)), "row_no"
    )
    assert values(deduplicated_df, "row_no", "customer_age", "rating") == [
        (3, None, None),
        (5, 34, 4.5),
        (6, 34, None),
    ]


def test_deduplication_orders_by_source_file_before_row_number(spark):
    rows = [
        make_raw_row(source_file="/b.csv", row_no=2),
        make_raw_row(source_file="/a.csv", row_no=9),
    ]
    assert values(
        cleaning.assign_routes(normalise_and_assess(spark, rows)),
        "source_file",
        "route",
    ) == [
        ("/a.csv", "clean"),
        ("/b.csv", "duplicate"),
    ]
