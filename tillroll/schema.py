"""Explicit schemas for all datasets. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _text(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


# The 16 order line fields in source order, with their types after cleaning.
FIELD_TYPES = {
    "order_id": TEXT,
    "transaction_id": TEXT,
    "customer_id": TEXT,
    "transaction_date": TEXT,
    "product_id": TEXT,
    "product_name": TEXT,
    "category": TEXT,
    "quantity": INT,
    "unit_price": DOUBLE,
    "total_amount": DOUBLE,
    "payment_method": TEXT,
    "customer_age": INT,
    "customer_gender": TEXT,
    "city": TEXT,
    "order_status": TEXT,
    "rating": DOUBLE,
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type == TEXT
)
NUMERIC_FIELDS = tuple(
    name for name, data_type in FIELD_TYPES.items() if data_type != TEXT
)

# Raw columns hold each field as a normalised string. Numeric fields get a suffix to show they are not cast yet.
RAW_COLUMN_BY_FIELD = {
    name: f"{name}_str" if name in NUMERIC_FIELDS else name for name in FIELDS
}
RAW_COLUMNS = tuple(RAW_COLUMN_BY_FIELD.values())

# A row's source position is unique within a batch and breaks ties in deduplication: the earliest row is kept.
# ``source_file`` is null for rows that did not come from a file.
_SOURCE_POSITION_TYPES = {"source_file": TEXT, "row_no": LONG}
SOURCE_POSITION_COLUMNS = tuple(_SOURCE_POSITION_TYPES)

# The two values of ``reject_kind``, also used as the quarantine folder names.
REJECT_KINDS = INVALID_KIND, DUPLICATE_KIND = "invalid", "duplicates"

_REGISTRY_TYPES = {
    "batch_id": TEXT,
    "input_path": TEXT,
    "start_time": TEXT,
    "end_time": TEXT,
    "input_records": LONG,
    "clean_records": LONG,
    "rejected_records": LONG,
    "status": TEXT,
    "error_message": TEXT,
}

TRANSACTIONS = columns(**FIELD_TYPES, batch_id=TEXT)
QUARANTINE = columns(**_text(RAW_COLUMNS), **_SOURCE_POSITION_TYPES, batch_id=TEXT)
QUARANTINE_EXPORT = columns(batch_id=TEXT, reject_kind=TEXT, **_text(RAW_COLUMNS))
RAW_ROWS = columns(row_no=LONG, batch_id=TEXT, **_text(FIELDS))
LANDING_FILES = columns(file_id=LONG, file_path=TEXT)
LANDING_LINES = columns(file_id=LONG, line_no=LONG, line_text=TEXT)
REGISTRY = columns(**_REGISTRY_TYPES)
REGISTRY_UPDATES = columns(update_no=LONG, **_REGISTRY_TYPES)
TABLE_PARTITIONS = columns(batch_id=TEXT, folder_path=TEXT)
STORED_PATHS = columns(stored_path=TEXT, is_folder=BooleanType())
RULES = columns(
    batch_id=TEXT,
    product_a_id=TEXT,
    product_b_id=TEXT,
    pair_count=LONG,
    orders_a=LONG,
    confidence=DOUBLE,
)
REMOVED_ROWS = columns(**FIELD_TYPES, batch_id=TEXT, removed_from=TEXT, copies=LONG)
LEDGER = columns(
    file_id=LONG,
    file_path=TEXT,
    batch_id=TEXT,
    line_count=LONG,
    verdict=TEXT,
    outcome=TEXT,
    header_lines=LONG,
    clean_records=LONG,
    invalid_records=LONG,
    duplicate_records=LONG,
)
DIGESTS = columns(
    kind=TEXT, value=TEXT, quantity=LONG, total_amount=DOUBLE, batch_id=TEXT
)
ID_COUNTS = columns(
    batch_id=TEXT, batch_version=TEXT, kind=TEXT, ids=LONG, first_seen=LONG
)
SKETCHES = columns(
    records=LONG,
    orders=BinaryType(),
    customers=BinaryType(),
    products=BinaryType(),
    batch_id=TEXT,
)
TREND = columns(
    batch_id=TEXT,
    orders=LONG,
    orders_wow_pct=DOUBLE,
    customers=LONG,
    customers_wow_pct=DOUBLE,
    quantity=LONG,
    quantity_wow_pct=DOUBLE,
    sales=DOUBLE,
    sales_wow_pct=DOUBLE,
    avg_order_value=DOUBLE,
    refreshed=BooleanType(),
)
