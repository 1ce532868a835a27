"""Filter, sort, paginate, format and serialise consolidated rows for the dashboard grid."""

import operator
import shlex
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farmtally.functions.quantities import format_quantity, magnitude_bucket
from farmtally.model import ANNUAL_COLUMNS, ANNUAL_HEADER, ANNUAL_KEY
from farmtally.operators.dashboard import DETAIL_ORDER, Selection, filter_by_selection
from farmtally.operators.ordering import SortKey, number_rows, sort_expressions

PAGE_SIZE = 10

_TEXT_COLUMNS = ("state", "commodity")
_COMMON_OPERATORS = {"equals": operator.eq, "not_equals": operator.ne}
_TEXT_OPERATORS = _COMMON_OPERATORS | {
    "contains": F.contains,
    "not_contains": lambda col, operand: ~F.contains(col, operand),
    "starts_with": F.startswith,
    "ends_with": F.endswith,
}
_NUMERIC_OPERATORS = _COMMON_OPERATORS | {
    "below": operator.lt,
    "at_most": operator.le,
    "above": operator.gt,
    "at_least": operator.ge,
}


def build_column_predicate(column: str, op_name: str, *operands: str | int) -> Column:
    """Build the predicate for one condition. Text matching is literal and case-insensitive; nulls only match ``blank``.

    If a single-operand operator is given several operands, the comparisons are combined with OR.
    """
    col = F.col(_validate_column(column))
    is_text = column in _TEXT_COLUMNS
    operators = _TEXT_OPERATORS if is_text else _NUMERIC_OPERATORS
    if op_name in ("blank", "not_blank") and not operands:
        return col.isNull() if op_name == "blank" else col.isNotNull()
    if op_name == "between" and not is_text and len(operands) == 2:
        return col.between(*operands)
    if op_name not in operators or not operands:
        raise ValueError(
            f"Column {column} has no test {op_name!r} with {len(operands)} operands"
        )
    normalize = F.lower if is_text else F.lit
    return reduce(
        operator.or_,
        (
            operators[op_name](normalize(col), normalize(F.lit(operand)))
            for operand in operands
        ),
    )


def read_filter(text: str) -> Column:
    """Parse a filter string of conditions joined by ``or``, e.g. ``state starts_with 'new ' or year blank``.

    Raises ``ValueError`` for an empty filter, an unknown column or operator, or an operand of the wrong type.
    """
    tokens = shlex.split(text)
    # "or" is a literal operand when it directly follows a text operator or is the last token.
    or_indices = [
        i
        for i, token in enumerate(tokens[:-1])
        if token == "or" and tokens[i - 1] not in _TEXT_OPERATORS
    ]
    conditions = []
    for clause in (
        tokens[start + 1 : end]
        for start, end in pairwise([-1, *or_indices, len(tokens)])
    ):
        if len(clause) < 2:
            raise ValueError(
                f"Each condition of the filter {text!r} needs a column and a test"
            )
        operand_type = str if _validate_column(clause[0]) in _TEXT_COLUMNS else int
        conditions.append(
            build_column_predicate(*clause[:2], *map(operand_type, clause[2:]))
        )
    return reduce(operator.or_, conditions)


def build_combined_predicate(filters: Sequence[str]) -> Column:
    return reduce(operator.and_, map(read_filter, filters), F.lit(True))


def apply_filters(annual: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Evaluate all named filters in a single scan, returning one row per filter and matching input row."""
    matched_filters = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in filters.items()))
    )
    return annual.select(
        F.explode(matched_filters).alias("filter_name"), *ANNUAL_COLUMNS
    )


def build_sort_order(
    sort_column: str | None = None, descending: bool = False
) -> tuple[SortKey, ...]:
    """Return sort keys with ``sort_column`` first and the default order as the tiebreaker."""
    if sort_column is None:
        return DETAIL_ORDER
    return (
        SortKey(_validate_column(sort_column), descending),
        *(key for key in DETAIL_ORDER if key.column != sort_column),
    )


def get_page(
    annual: DataFrame,
    order: Sequence[SortKey],
    page_no: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page (0-based) of the rows with a non-null total, each with its global ``position``.

    Each task keeps only its top N rows, which avoids a full sort.
    """
    sort_cols = sort_expressions(order)
    offset = _page_offset(page_no, page_size)
    page = (
        annual.dropna(subset=["total_production"])
        .orderBy(*sort_cols)
        .offset(offset)
        .limit(page_size)
    )
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return _format_page_rows(
        page.withColumn("position", offset + row_number), page_size
    )


def build_formatted_pages(
    annual: DataFrame, order: Sequence[SortKey], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate rows with a non-null total, adding position, page (0-based), row on page (1-based) and formatted total."""
    total = F.col("total_production")
    bucket = (
        magnitude_bucket(total, 4) if order[0].column == "total_production" else None
    )
    return _format_page_rows(
        number_rows(annual.filter(total.isNotNull()), order, bucket), page_size
    )


def get_matching_rows(
    annual: DataFrame, selection: Selection | None, filters: Sequence[str]
) -> DataFrame:
    """Return the rows with a non-null total that match all filters and the selection, if given."""
    selected = (
        filter_by_selection(annual, selection)
        if selection
        else annual.dropna(subset=["total_production"])
    )
    return selected.filter(build_combined_predicate(filters))


def build_grid_view(
    annual: DataFrame,
    selection: Selection | None,
    filters: Sequence[str],
    order: Sequence[SortKey],
    page_no: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Apply the selection, filters, sort order and pagination, and add the total ``matching_rows`` count."""
    filtered = get_matching_rows(annual, selection, filters)
    pages = (
        build_formatted_pages(filtered, order, page_size)
        if page_no is None
        else get_page(filtered, order, page_no, page_size)
    )
    return pages.drop("row_on_page").withColumn(
        "matching_rows", filtered.agg(F.count("*")).scalar()
    )


def to_json_records(annual: DataFrame) -> DataFrame:
    """Serialise each row to a JSON object for the grid, including null fields."""
    fields = (
        F.col(column).alias(name) for column, name in zip(ANNUAL_COLUMNS, ANNUAL_HEADER)
    )
    return annual.select(
        *ANNUAL_KEY,
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"),
    )


def _page_offset(page_no: int, page_size: int) -> int:
    if page_no < 0 or page_size < 1:
        raise ValueError("Pages count from 0 and hold at least one row")
    return page_no * page_size


def _format_page_rows(numbered_rows: DataFrame, page_size: int) -> DataFrame:
    row_index = F.col("position") - 1
    return numbered_rows.select(
        "position",
        F.floor(row_index / page_size).cast("int").alias("page_no"),
        (row_index % page_size + 1).alias("row_on_page"),
        *ANNUAL_COLUMNS,
        format_quantity(F.col("total_production")).alias("total_text"),
    )


def _validate_column(column: str) -> str:
    if column not in ANNUAL_COLUMNS:
        raise ValueError(
            f"Unknown column {column!r}; choose from {', '.join(ANNUAL_COLUMNS)}"
        )
    return column
