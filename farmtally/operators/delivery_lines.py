"""Parse and validate the lines of delivered CSV files.

Each file has its own header, so columns are resolved by name per file. Spark's CSV reader can't do that or
report a rejected line's number and reason, so parsing uses built-in string functions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farmtally.execution import get_task_count
from farmtally.functions import quantities, text
from farmtally.model import REQUIRED_COLUMNS

LINES_PER_BLOCK = 2_000
_BYTE_ORDER_MARK = "\ufeff"


def parse_and_validate_lines(
    deliveries: DataFrame,
    tasks: int | None = None,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return one row per non-empty data line, with its typed fields or a rejection ``reason``.

    The header (line 1) gets a row with neither, so every file appears in the ledger even if its content is null.
    """
    lines = _split_into_numbered_lines(
        deliveries, tasks or get_task_count(deliveries), lines_per_block
    )
    parsed = lines.withColumn("fields", text.split_fields(F.col("line"))).withColumns(
        {
            name: text.unquote(F.get("fields", F.col(f"layout.{name}")))
            for name in REQUIRED_COLUMNS
        }
    )
    # Exploding a one-element array blocks predicate pushdown, which would parse each line again.
    validated = parsed.withColumn(
        "reason", F.explode(F.array(F.when(F.col("line_no") > 1, _rejection_reason())))
    )

    cleaned_cols = {
        name: F.when(_is_accepted() & (F.col(name) != ""), F.col(name))
        for name in REQUIRED_COLUMNS
    }
    return validated.withColumns(cleaned_cols).select(
        "file_id",
        "file_name",
        "commodity",
        "line_no",
        "reason",
        F.when(_is_rejected(), F.col("line")).alias("line"),
        F.col("year").cast("int"),
        "period",
        F.col("state_ansi").cast("bigint"),
        quantities.parse_amount("value").alias("amount"),
        quantities.is_withheld("value").alias("is_suppressed"),
    )


def get_accepted_facts(lines: DataFrame) -> DataFrame:
    """Return facts from the lines that passed validation, keeping duplicates."""
    return lines.filter(_is_accepted()).select(
        "file_id",
        "commodity",
        "year",
        "period",
        "state_ansi",
        "amount",
        "is_suppressed",
    )


def rejected(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the location and reason the sender needs to fix them."""
    return lines.filter(_is_rejected()).select(
        "file_id", "file_name", "line_no", "reason", "line"
    )


def build_ledger(lines: DataFrame) -> DataFrame:
    """Return the accepted, rejected and withheld line counts and the total amount for each file."""
    return lines.groupBy("file_id", "file_name", "commodity").agg(
        F.count_if(_is_accepted()).alias("accepted_lines"),
        F.count_if(_is_rejected()).alias("rejected_lines"),
        F.count_if("is_suppressed").alias("withheld_lines"),
        F.sum("amount").alias("total"),
    )


def _is_accepted() -> Column:
    return (F.col("line_no") > 1) & F.col("reason").isNull()


def _is_rejected() -> Column:
    return F.col("reason").isNotNull()


def _split_into_numbered_lines(
    deliveries: DataFrame, tasks: int, lines_per_block: int
) -> DataFrame:
    """Split files into numbered lines, in blocks. A file's first block, usually its only one, is not shuffled.

    The remaining blocks are repartitioned so that large files are parsed in parallel.
    """
    file_cols = ("file_id", "file_name", "commodity", "layout")

    def split_lines(files: DataFrame, limit: int = -1) -> DataFrame:
        lines = F.split(
            F.replace(F.coalesce("csv_text", F.lit("")), F.lit("\r\n"), F.lit("\n")),
            "\n",
            limit,
        )
        return files.withColumn("lines", lines).withColumn(
            "layout", _parse_header_layout(F.col("lines")[0])
        )

    first_blocks = split_lines(deliveries, lines_per_block + 1).select(
        *file_cols,
        F.lit(1).alias("start"),
        F.slice("lines", 1, lines_per_block).alias("block"),
    )
    is_multi_block = F.octet_length(
        F.substring_index("csv_text", "\n", lines_per_block)
    ) < F.octet_length("csv_text")
    blocks = F.transform(
        F.sequence(F.lit(lines_per_block + 1), F.size("lines"), F.lit(lines_per_block)),
        lambda start: F.struct(
            start.alias("start"),
            F.slice("lines", start, lines_per_block).alias("block"),
        ),
    )
    remaining_blocks = (
        split_lines(deliveries.filter(is_multi_block))
        .select(*file_cols, F.inline(blocks))
        .repartition(tasks, "file_id", "start")
    )
    return (
        first_blocks.union(remaining_blocks)
        .select(*file_cols, "start", F.posexplode("block").alias("place", "line"))
        .withColumn("line_no", F.col("start") + F.col("place"))
        .filter((F.col("line_no") == 1) | (F.col("line") != ""))
    )


def _parse_header_layout(header: Column) -> Column:
    """Return the header's field count and the first index of each required column (0-based; -1 if missing)."""
    names = F.transform(
        text.split_fields(F.regexp_replace(header, f"^{_BYTE_ORDER_MARK}", "")),
        text.unquote,
    )
    indices = (
        (F.array_position(names, name) - 1).cast("int").alias(key)
        for key, name in REQUIRED_COLUMNS.items()
    )
    return F.struct(F.size(names).alias("width"), *indices)


def _rejection_reason() -> Column:
    empty_or_digits = r"\A[0-9]{0,9}\z"
    return (
        F.when(
            F.least(*(f"layout.{name}" for name in REQUIRED_COLUMNS)) < 0,
            "missing_column",
        )
        .when(text.has_unclosed_quote(F.col("line")), "open_quote")
        .when(F.size("fields") != F.col("layout.width"), "field_count")
        .when(~F.col("year").rlike(empty_or_digits), "bad_year")
        .when(~F.col("state_ansi").rlike(empty_or_digits), "bad_state")
        .when(
            F.col("value").contains(".") & F.col("value").rlike(r"[0-9]\.[0-9]"),
            "fraction",
        )
    )
