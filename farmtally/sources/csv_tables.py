"""CSV readers and writers for commodity tables, the state lookup, and the consolidated table and its extracts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farmtally.model import (
    ANNUAL_COLUMNS,
    ANNUAL_HEADER,
    ANNUAL_KEY,
    ANNUAL_SCHEMA,
    REQUIRED_COLUMNS,
    STATE_SCHEMA,
)
from farmtally.sources.csv_records import read_records
from farmtally.sources.files import split_path

LOOKUP_HEADER = ("State", "State_ANSI")
# All supported columns of a commodity file. Header matching is case-insensitive, e.g. Year and State_ANSI.
_PRODUCTION_SCHEMA = (
    "year int, period string, geo_level string, state_ansi bigint, commodity_id bigint, domain string, value string, "
    "site_id bigint, received_at timestamp_ntz"
)

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a nullValue sentinel absent from the data, an empty field is read as null and a quoted "" as an empty string.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\0null\0",
}


def read_production_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read a full commodity table from a CSV file or a directory of files with the same schema.

    Values remain strings. If ``site_id`` is missing, rows are state-level; if ``received_at`` is missing, it
    defaults to the path's modification time. Malformed lines fail the job, so load files that may contain them
    through an inbox, which quarantines them. Large files are always split across tasks. If no quoted value spans
    multiple lines, disable ``line_breaks`` to skip the multiline detection pass.
    """
    header = _read_header(spark, path)
    column_names = [name.lower() for name in header]
    if missing := [
        header_name
        for name, header_name in REQUIRED_COLUMNS.items()
        if name not in column_names
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    declared_schema = StructType.fromDDL(_PRODUCTION_SCHEMA)
    read_schema = _schema_in_header_order(
        column_names, dict(zip(declared_schema.names, declared_schema))
    )
    if line_breaks:
        df = _parse_records(read_records(spark, path), header, read_schema)
    else:
        df = (
            spark.read.schema(read_schema)
            .options(**DIALECT, **_STRICT_READ_OPTIONS)
            .csv(path)
        )

    folder, name = split_path(spark, path)
    defaults = {
        "site_id": F.lit(None),
        "received_at": F.timestamp_millis(F.lit(folder.modified_millis(name))),
    }
    default_columns = {
        name: value.cast(declared_schema[name].dataType)
        for name, value in defaults.items()
        if name not in column_names
    }
    return df.withColumns(default_columns).select(
        *(
            name
            for name in declared_schema.names
            if name in (*column_names, *default_columns)
        )
    )


def read_state_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the state lookup. Accepts a byte order mark and CRLF; the header must match ``LOOKUP_HEADER``."""
    header = _read_header(spark, path)
    if header != LOOKUP_HEADER:
        raise ValueError(
            f"{path} has the header {','.join(header)}, not {','.join(LOOKUP_HEADER)}"
        )
    return _read_by_name(spark, path, header, LOOKUP_HEADER, STATE_SCHEMA)


def read_annual_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the consolidated table, matching columns by name. Raises if any of its four columns is missing."""
    header = _read_header(spark, path, required=ANNUAL_HEADER)
    return _read_by_name(
        spark, path, header, ANNUAL_HEADER, ANNUAL_SCHEMA, multiLine=True
    )


def write_annual_csv(
    annual: DataFrame, path: str, order: Sequence[Column | str] = ANNUAL_KEY
) -> None:
    """Publish consolidated rows as one sorted CSV file, replacing any existing file with a single rename.

    A single task writes the file, which has at most one row per state, year and commodity regardless of
    the number of source reports.
    """
    folder, name = split_path(annual.sparkSession, path)
    with folder.draft() as staging_dir:
        _write(
            annual.repartition(1).sortWithinPartitions(*order),
            folder.path_of(staging_dir),
        )
        (part_file,) = (
            entry for entry in folder.names(staging_dir) if entry.endswith(".csv")
        )
        folder.replace_file(f"{staging_dir}/{part_file}", name)


def write_annual_csv_parts(
    annual: DataFrame, path: str, order: Sequence[Column | str] = ANNUAL_KEY
) -> None:
    """Write consolidated rows in parallel to a new directory. Part file names follow the global sort order."""
    _write(annual.orderBy(*order), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a single published file, with 1-based line numbers."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    numbered_lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(lines).alias("place", "line")
    )
    return numbered_lines.select((F.col("place") + 1).alias("line_no"), "line")


def _write(annual: DataFrame, path: str) -> None:
    # Override the default comment character so names starting with # are not quoted.
    annual.select(*ANNUAL_COLUMNS).toDF(*ANNUAL_HEADER).write.options(
        **DIALECT, lineSep="\n", comment="\0"
    ).csv(path)


def _read_header(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> tuple[str, ...]:
    header = tuple(spark.read.options(**DIALECT).csv(path).columns)
    if missing := [name for name in required if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return header


def _read_by_name(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    source_columns: Sequence[str],
    schema: str,
    **options,
) -> DataFrame:
    fields_by_name = dict(zip(source_columns, StructType.fromDDL(schema)))
    df = (
        spark.read.schema(_schema_in_header_order(header, fields_by_name))
        .options(**DIALECT, **_STRICT_READ_OPTIONS, **options)
        .csv(path)
    )
    return df.select(
        *(F.col(name).alias(field.name) for name, field in fields_by_name.items())
    )


def _schema_in_header_order(
    header: Sequence[str], fields_by_name: Mapping[str, StructField]
) -> StructType:
    """Build a schema in header order, because Spark applies CSV schemas by position."""
    types = (
        fields_by_name[name].dataType if name in fields_by_name else StringType()
        for name in header
    )
    return StructType(list(map(StructField, header, types)))


def _parse_records(
    records: DataFrame, header: Sequence[str], schema: StructType
) -> DataFrame:
    """Parse CSV records, skipping headers and empty lines. A mismatched header fails like any malformed line."""
    header_or_empty_pattern = (
        r"\A(\uFEFF?" + ",".join(rf'"?\Q{name}\E"?' for name in header) + r")?\z"
    )
    options = {
        name: str(value) for name, value in (DIALECT | _STRICT_READ_OPTIONS).items()
    }
    parsed = F.from_csv("record", schema.toDDL(), options)
    return records.filter(~F.col("record").rlike(header_or_empty_pattern)).select(
        F.inline(F.array(parsed))
    )
