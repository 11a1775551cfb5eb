"""The weekly report: a batch's record audit, its sales overview and five summaries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.display import (
    format_decimal,
    format_money,
    or_not_available,
    format_percent,
)
from tillroll.operators import sales
from tillroll.operators.accounting import quality_audit
from tillroll.operators.batches import broadcast_join_on_batch
from tillroll.reports.layout import (
    Field,
    ReportLayout,
    RowOrder,
    Table,
    Text,
    format_table_lines,
)
from tillroll.settings import DEFAULT_CURRENCY


@dataclass(frozen=True, eq=False)
class SummarySpec:
    """Defines a weekly summary's aggregation, CSV export and text table layout."""

    file_name: str
    compute: Callable[[DataFrame], DataFrame]
    csv_columns: Sequence[str]
    table: Table

    def complete(self, rows: DataFrame, totals: DataFrame) -> DataFrame:
        """Add each row's share of the batch's ``total_sales`` if this summary includes a share column."""
        return (
            sales.with_sales_share(rows, totals)
            if _SHARE_FIELD.column in self.csv_columns
            else rows
        )

    def csv(self, rows: DataFrame) -> DataFrame:
        """Format the output of `complete` for CSV export, sorted within each batch."""
        sorted_rows = rows.orderBy("batch_id", *self.table.order.columns())
        formatted_columns = {
            name: format_decimal(F.col(name))
            for name in (_SALES_FIELD.column, _SHARE_FIELD.column)
            if name in self.csv_columns
        }
        return sorted_rows.withColumns(formatted_columns).select(
            "batch_id", *self.csv_columns
        )


_SALES_FIELD = Field("Sales", "sales", 14, format_decimal)
_TRAILING_SALES_FIELD = Field("Sales", "sales", show=format_decimal)
_SHARE_FIELD = Field("Share", "sales_share_pct", show=format_percent)

CATEGORIES = SummarySpec(
    "category_summary.csv",
    sales.category_summary,
    (
        "category",
        "quantity",
        "sales",
        "order_count",
        "transaction_count",
        "sales_share_pct",
    ),
    Table(
        (
            Field("Category", "category", 20),
            Field("Orders", "order_count", 8),
            Field("Units", "quantity", 10),
            _SALES_FIELD,
            _SHARE_FIELD,
        ),
        RowOrder(["sales"], ["category"]),
    ),
)
PRODUCTS = SummarySpec(
    "product_summary.csv",
    sales.product_summary,
    ("product_id", "product_name", "category", "quantity_sold", "sales", "order_count"),
    Table(
        (
            Field("Product", "product_id", 10),
            Field("Name", "product_name", 24, clip=True),
            Field("Orders", "order_count", 8),
            Field("Units", "quantity_sold", 8),
            _TRAILING_SALES_FIELD,
        ),
        RowOrder(
            ["sales", "quantity_sold"], ["product_id", "product_name", "category"]
        ),
    ),
)
PAYMENTS = SummarySpec(
    "payment_summary.csv",
    sales.payment_summary,
    ("payment_method", "transaction_count", "sales", "sales_share_pct"),
    Table(
        (
            Field("Method", "payment_method", 20),
            Field("Transactions", "transaction_count", 14),
            _SALES_FIELD,
            _SHARE_FIELD,
        ),
        RowOrder(["sales"], ["payment_method"]),
    ),
)
STATUSES = SummarySpec(
    "order_status_summary.csv",
    sales.order_status_summary,
    ("order_status", "status_count", "order_count", "sales", "audit_note"),
    Table(
        (
            Field("Status", "order_status", 18),
            Field("Transactions", "status_count", 12),
            Field("Orders", "order_count", 10),
            _SALES_FIELD,
            Field("Audit note", "audit_note"),
        ),
        RowOrder(["status_count"], ["order_status"]),
    ),
)
CUSTOMERS = SummarySpec(
    "customer_summary.csv",
    sales.customer_summary,
    ("customer_id", "orders", "quantity", "sales", "city"),
    Table(
        (
            Field("Customer", "customer_id", 12),
            Field("City", "city", 16, clip=True),
            Field("Orders", "orders", 8),
            Field("Units", "quantity", 8),
            _TRAILING_SALES_FIELD,
        ),
        RowOrder(["sales", "orders"], ["customer_id", "city"]),
    ),
)
SUMMARIES = (CATEGORIES, PRODUCTS, PAYMENTS, STATUSES, CUSTOMERS)


def render_weekly_text(
    overview: DataFrame,
    summaries: Mapping[SummarySpec, DataFrame],
    registry: DataFrame,
    quarantined: DataFrame,
    currency: str = DEFAULT_CURRENCY,
) -> Text:
    """Render the weekly text report for each batch in ``overview``."""
    overview_with_audit = broadcast_join_on_batch(
        overview, quality_audit(overview, registry, quarantined)
    )
    layout = ReportLayout(
        broadcast_join_on_batch(
            overview_with_audit, registry.select("batch_id", "input_path"), "left"
        )
    )
    layout.title("WEEKLY SALES REPORT")
    layout.figures(
        {
            "Batch": F.col("batch_id"),
            "Input path": or_not_available(F.col("input_path")),
            "Processed at": or_not_available(F.col("processed_at")),
            "Currency": currency,
        }
    )
    layout.section("1. Record audit")
    layout.figures(
        {
            "Input records": F.col("input_records"),
            "Clean records": F.col("clean_records"),
            "Invalid records": F.col("invalid_records"),
            "Duplicate records": F.col("duplicate_records"),
            "Total excluded": F.col("total_excluded"),
            "Clean share": format_percent(F.col("clean_pct")),
            "Repeats in the table": F.col("in_table_duplicates"),
        }
    )
    layout.section("2. Sales overview")
    layout.figures(
        {
            "Orders": F.col("distinct_orders"),
            "Transactions": F.col("distinct_transactions"),
            "Customers": F.col("distinct_customers"),
            "Products": F.col("distinct_products"),
            "Units": F.col("total_quantity"),
            "Gross sales": format_money(F.col("total_sales"), currency),
            "Average order value": format_money(F.col("avg_order_value"), currency),
            "Orders per customer": format_decimal(F.col("orders_per_customer")),
            "Sales per customer": format_money(F.col("sales_per_customer"), currency),
        }
    )
    sections = (
        "3. Categories",
        "4. Products",
        "5. Payment methods",
        "6. Order statuses",
        "7. Customers",
    )
    for section, spec in zip(sections, SUMMARIES, strict=True):
        layout.section(section)
        layout.table(spec.table, summaries[spec])
    layout.write("", "Sales are gross: cancelled and returned orders are included.")
    return layout.text()


def render_unbounded_tables(transactions: DataFrame) -> Text:
    """Render the rows of the unbounded product and customer tables as one document per batch and ``section``."""
    scope = ("batch_id", "section")
    product_lines, customer_lines = (
        format_table_lines(
            spec.table,
            spec.compute(transactions).withColumn("section", F.lit(section)),
            scope,
        )
        for section, spec in (("products", PRODUCTS), ("customers", CUSTOMERS))
    )
    return Text(product_lines.union(customer_lines), scope)
