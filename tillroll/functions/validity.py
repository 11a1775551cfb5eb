"""Validation rules and completeness scoring for normalised order lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import parse_double, matches_date_format, parse_int

REQUIRED_IDS = ("order_id", "transaction_id", "customer_id", "product_id")

# A line's total must differ from quantity times price by less than this, in double arithmetic.
AMOUNT_TOLERANCE = 0.01


def build_rejection_conditions() -> dict[str, Column]:
    """Map each rejection reason to the condition that triggers it.

    Conditions never evaluate to null, so every row is classified as either valid or invalid.
    """
    quantity = parse_int(F.col("quantity_str"))
    price = parse_double(F.col("unit_price_str"))
    total = parse_double(F.col("total_amount_str"))
    numeric_errors = {
        "bad_quantity": F.coalesce(quantity, F.lit(0)) <= 0,
        "bad_unit_price": F.coalesce(price, F.lit(0.0)) <= 0,
        "bad_total_amount": F.coalesce(total, F.lit(0.0)) <= 0,
    }
    amount_matches = F.abs(total - quantity * price) < AMOUNT_TOLERANCE
    return {
        **{f"missing_{name}": F.col(name) == "" for name in REQUIRED_IDS},
        "bad_date": ~matches_date_format(F.col("transaction_date")),
        **numeric_errors,
        "amount_mismatch": ~reduce(or_, numeric_errors.values()) & ~amount_matches,
    }


def is_valid() -> Column:
    """Return whether the row passes all validation rules."""
    return ~reduce(or_, build_rejection_conditions().values())


def rejection_reasons() -> Column:
    """Return the row's rejection reasons in ascending order, or an empty array for a valid row."""
    conditions = build_rejection_conditions()
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def count_populated_optional_fields() -> Column:
    """Count the populated optional fields (customer age and rating). Malformed values count as populated."""
    return (F.col("customer_age_str") != "").cast("int") + (
        F.col("rating_str") != ""
    ).cast("int")
