"""Text summaries of a table: row count, preview rows and column statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yescast.functions.formats import row_count_line
from yescast.operators.profile import profile_columns
from yescast.operators.sampling import SAMPLE_ROWS, random_sample
from yescast.runtime import reliable_checkpoint, run_concurrently

TAIL_ROWS = 5
SEPARATOR = "..."
MOSTLY_EMPTY_MARK = " ***"


@dataclass(frozen=True)
class TableSummary:
    """A table's exact row count, preview rows, and one ``profile_columns`` row per column."""

    table_name: str
    n_rows: int
    count_line: str
    tail: Sequence[Row]
    columns: Sequence[Row]

    def lines(self) -> list[list[str | None]]:
        """Return the preview rows, a separator and four statistics, each as a label followed by one cell per column."""
        formatters = {
            "n": lambda column: f"{column.n:8,d}",
            "n_unique": lambda column: f"{column.n_unique:8,d}",
            "cardinality_fraction": lambda column: _format_fraction(
                column.cardinality_fraction
            ),
            "empty_fraction": lambda column: _format_fraction(
                column.empty_fraction, column.is_mostly_empty
            ),
        }
        return [
            *(
                ["row", *(None if value is None else str(value) for value in row)]
                for row in self.tail
            ),
            [SEPARATOR] * (len(self.columns) + 1),
            *(
                [label, *map(formatter, self.columns)]
                for label, formatter in formatters.items()
            ),
        ]

    def markdown(self) -> str:
        """Render the row count followed by the summary as a Markdown table."""
        header = ["", *(column.column_name for column in self.columns)]
        table = [header, ["---"] * len(header), *self.lines()]
        return "\n".join(
            [
                self.count_line,
                "",
                *(
                    f"| {' | '.join(map(_escape_markdown_cell, line))} |"
                    for line in table
                ),
            ]
        )


def row_count(df: DataFrame, schema: str, table: str) -> DataFrame:
    """Return a single-row DataFrame with table_name, n_rows and the aligned report line."""
    n_rows = F.count("*")
    return df.select(
        F.lit(table).alias("table_name"),
        n_rows.alias("n_rows"),
        row_count_line(schema, table, n_rows).alias("line"),
    )


def summarise_sample(
    df: DataFrame, schema: str, table: str, sample_size: int = SAMPLE_ROWS
) -> TableSummary:
    """Summarise a table of any size from a single random sample. Only the row count covers the full table."""
    count_row = row_count(df, schema, table).first()
    sample_df = reliable_checkpoint(
        random_sample(df, sample_size, n_rows=count_row.n_rows)
    )
    return TableSummary(
        *count_row, sample_df.tail(TAIL_ROWS), _collect_column_stats(sample_df)
    )


def summarise_full_table(
    df: DataFrame, schema: str, table: str, columns: Sequence[str], latest_by: str
) -> TableSummary:
    """Summarise ``columns`` over all rows and preview the latest rows by ``latest_by``, breaking ties by value."""
    latest_df = (
        df.orderBy(*map(F.desc, [latest_by, *columns]))
        .limit(TAIL_ROWS)
        .select(*columns)
    )
    count_row, tail, column_stats = run_concurrently(
        df.sparkSession,
        row_count(df, schema, table).first,
        latest_df.collect,
        lambda: _collect_column_stats(df.select(*columns)),
    )
    return TableSummary(*count_row, tail[::-1], column_stats)


def _collect_column_stats(df: DataFrame) -> list[Row]:
    return sorted(profile_columns(df).collect(), key=lambda column: column.column_no)


def _format_fraction(value: float | None, is_mostly_empty: bool = False) -> str | None:
    return (
        None
        if value is None
        else f"{value:.3f}{MOSTLY_EMPTY_MARK if is_mostly_empty else ''}"
    )


def _escape_markdown_cell(cell: str | None) -> str:
    return " ".join((cell or "").replace("|", "\\|").splitlines())
