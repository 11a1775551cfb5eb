"""Layout components for text reports.

The product and customer tables are unbounded, so a report is never collected on a single node. It is a
DataFrame of lines with sort keys, which Spark sorts and writes in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.display import as_text, pad_or_truncate, pad_right
from tillroll.operators.ranking import number_rows, number_sorted_rows

_PAGE_WIDTH = 80
_LINE_SORT_COLUMNS = ("block", "heading", "measures", "labels")


@dataclass(frozen=True)
class RowOrder:
    """Row sort order: the optional string column ``within``, then ``measures`` descending, then ``labels``."""

    measures: Sequence[str] = ()
    labels: Sequence[str] = ()
    within: str | None = None

    def columns(self) -> list[Column | str]:
        """Return the sort columns to pass to ``orderBy``."""
        return [
            *([self.within] if self.within else []),
            *map(F.desc, self.measures),
            *self.labels,
        ]

    def position(self) -> list[Column]:
        """Encode the order as three ascending sort keys with the same schema for every table."""
        return [
            (F.col(self.within) if self.within else F.lit("")).alias("heading"),
            F.array(*(-F.col(name) for name in self.measures))
            .cast("array<double>")
            .alias("measures"),
            F.array(*self.labels).cast("array<string>").alias("labels"),
        ]


@dataclass(frozen=True)
class Field:
    """A column of a text table. Values longer than ``width`` overflow, or are truncated if ``clip`` is set."""

    title: str
    column: str
    width: int = 0
    show: Callable[[Column], Column] = as_text
    clip: bool = False
    separator: str = " | "


@dataclass(frozen=True)
class Table:
    """A fixed-width table. Each field is preceded by its separator, except the first."""

    fields: Sequence[Field]
    order: RowOrder

    def title_line(self) -> str:
        header = "".join(
            field.separator + field.title.ljust(field.width) for field in self.fields
        )
        return header.removeprefix(self.fields[0].separator)

    def line(self) -> Column:
        """Return an expression that formats a row as a line of text."""
        parts = []
        for field in self.fields:
            pad_fn = pad_or_truncate if field.clip else pad_right
            parts += [
                F.lit(field.separator),
                pad_fn(field.show(F.col(field.column)), field.width),
            ]
        return F.concat(*parts[1:])


@dataclass(frozen=True)
class Text:
    """Text lines with sort keys, forming one document per ``scope`` key.

    If ``presorted``, each document's lines are already ordered within and across partitions, so no shuffle is needed.
    """

    lines: DataFrame
    scope: Sequence[str]
    presorted: bool = False

    def in_order(self) -> DataFrame:
        """Return the scope columns and ``line_text``, sorted for writing."""
        if self.presorted:
            indexed_lines = self.lines.withColumn(
                "place", F.monotonically_increasing_id()
            )
            return indexed_lines.sortWithinPartitions(*self.scope, "place").select(
                *self.scope, "line_text"
            )
        return self.lines.orderBy(*self.scope, *_LINE_SORT_COLUMNS).select(
            *self.scope, "line_text"
        )

    def numbered(self) -> DataFrame:
        """Return the scope columns, a 1-based ``line_no`` and ``line_text``, sorted for writing."""
        if self.presorted:
            lines_with_partition_id = self.lines.select(
                *self.scope, "line_text", F.spark_partition_id().alias("stretch")
            )
            lines = number_sorted_rows(
                lines_with_partition_id, self.scope, "line_no", F.broadcast
            )
        else:
            lines = number_rows(
                self.lines,
                self.scope,
                _LINE_SORT_COLUMNS,
                "line_no",
                keep=["line_text"],
            )
        return lines.select(*self.scope, "line_no", "line_text").sortWithinPartitions(
            *self.scope, "line_no"
        )


def format_table_lines(
    table: Table, df: DataFrame, scope: Sequence[str], block: int = 0
) -> DataFrame:
    """Format the rows of ``df`` as table lines with the sort keys that `Text` expects."""
    sort_keys = [F.lit(block).alias("block"), *table.order.position()]
    return df.select(*scope, *sort_keys, table.line().alias("line_text"))


class ReportLayout:
    """Builds one report per row of ``report_data``, with content in the order it is added.

    If ``presorted``, each table's rows must be materialised in sorted order: by ``scope``, then by the table's order.
    """

    def __init__(
        self,
        report_data: DataFrame,
        scope: Sequence[str] = ("batch_id",),
        presorted: bool = False,
    ) -> None:
        self._facts = report_data
        self._scope = scope
        self._presorted = presorted
        self._single_lines: list[Column] = []
        self._tables: dict[int, DataFrame] = {}

    def write(self, *lines: str | Column, when: Column | None = None) -> None:
        """Append literal lines or expressions over the report data to all reports, or only those matching ``when``."""
        self._single_lines += [
            F.lit(line) if when is None else F.when(when, line) for line in lines
        ]

    def title(self, text: str) -> None:
        self.write("=" * _PAGE_WIDTH, text, "=" * _PAGE_WIDTH)

    def section(self, text: str) -> None:
        self.write("", text, "-" * _PAGE_WIDTH)

    def figures(
        self, values: Mapping[str, str | Column], when: Column | None = None
    ) -> None:
        """Append one ``label : value`` line per entry, with the colons aligned."""
        width = max(map(len, values))
        for label, value in values.items():
            self.write(
                F.concat(F.lit(f"{label:<{width}} : "), as_text(F.lit(value))),
                when=when,
            )

    def table(self, table: Table, df: DataFrame) -> None:
        """Append a table's header and rows."""
        self.write(table.title_line())
        self.rows(table, df)

    def rows(self, table: Table, df: DataFrame) -> None:
        """Append a table's rows without a header. They share a single block index."""
        block = len(self._single_lines)
        self._tables[block] = format_table_lines(table, df, self._scope, block)
        self._single_lines.append(F.lit(None))

    def text(self) -> Text:
        single_lines = (
            self._facts.select(
                *self._scope,
                F.posexplode(F.array(*self._single_lines)).alias("block", "line_text"),
            )
            .filter(F.col("line_text").isNotNull())
            .select("*", *RowOrder().position())
        )
        if not self._presorted:
            return Text(
                reduce(DataFrame.unionByName, self._tables.values(), single_lines),
                self._scope,
            )
        segments, start_block = [], 0
        for block, table_lines in self._tables.items():
            segments += [
                single_lines.filter(F.col("block").between(start_block, block)),
                table_lines,
            ]
            start_block = block
        segments.append(single_lines.filter(F.col("block") >= start_block))
        return Text(
            reduce(DataFrame.unionByName, segments), self._scope, presorted=True
        )
