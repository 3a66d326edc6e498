"""Read and write postings as CSV without corrupting JSON fields or free text.

Fields are read as strings and cast afterwards, so an invalid value affects only that field
instead of dropping the record or failing the job.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from jobmill.functions.numbers import nan_to_null, parse_as
from jobmill.operators.frames import MissingColumnsError, column
from jobmill.schema import EXPORT_COLUMNS, POSTING_SCHEMA
from jobmill.sources.csv_records import (
    FILE_PATH,
    RECORD_POSITION,
    extract_data_records,
    is_well_formed,
    scan_lines,
)
from jobmill.sources.storage import require_path, require_safe_to_overwrite

BYTE_ORDER_MARK = "\ufeff"

# Tokens that spreadsheets and statistics tools write for missing values.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FILE_NAME = "file_name"
MALFORMED = "malformed_record"

# Quotes are escaped by doubling, so a backslash is an ordinary character.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_fields(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = EXPORT_COLUMNS,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory into string columns named after the lowercased header.

    Each non-empty record produces one row, with the same parsing rules for any file size. Empty
    fields, null tokens and missing trailing fields become null. `file_path` and `record_place`
    identify the record's source. `malformed_record` holds the raw record if it has more fields than
    the header, or text after a closing quote.

    Args:
        required_cols: Columns that the header must contain. The header is read from one file, and
            any file with a different header raises an error.
        multiline: Whether quoted fields may contain line breaks. If False, a line with an unclosed
            quote is malformed and does not affect the next line.
    """
    lines_df = scan_lines(spark.read, require_path(spark, path))
    header_row = lines_df.filter(~col("value").isin("", "\r")).first()
    if header_row is None:
        raise MissingColumnsError(f"{path} has no header")
    [column_names] = csv.reader([header_row.value.lower()], strict=True)
    if missing_cols := [
        name for name in required_cols if name.lower() not in column_names
    ]:
        raise MissingColumnsError(
            f"header of {path} lacks the columns: {', '.join(missing_cols)}"
        )
    return parse_lines(lines_df, column_names, multiline=multiline)


def parse_lines(
    lines_df: DataFrame, column_names: Sequence[str], *, multiline: bool = True
) -> DataFrame:
    """Parse a batch from `scan_lines` with a known header, using the same rules as `read_fields`."""
    return split_fields(
        extract_data_records(lines_df, column_names, multiline=multiline),
        "record_text",
        column_names,
    )


def split_fields(
    records_df: DataFrame, record_col: str, column_names: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Replace a column of raw CSV records with the parsed fields and `malformed_record`."""
    other_cols = [name for name in records_df.columns if name != record_col]
    record = col(record_col)
    schema = StructType([StructField(name, StringType()) for name in column_names])
    parsed = from_csv(record, schema.toDDL(), _CSV_OPTIONS)
    malformed = when(~is_well_formed(record, len(column_names)), record).alias(
        MALFORMED
    )
    # The `inline` generator ensures each record is parsed once, regardless of downstream filters.
    fields_df = records_df.filter(record != "").select(
        *other_cols, record, inline(array(parsed))
    )
    null_literals = [lit(token) for token in ("", *NULL_TOKENS)]
    value_cols = [
        when(~column(name).isin(null_literals), column(name)).alias(name)
        for name in column_names
    ]
    return fields_df.select(*other_cols, *value_cols, malformed)


def filter_well_formed(fields: DataFrame) -> DataFrame:
    """Return the records whose fields can be mapped to the header columns."""
    return fields.filter(col(MALFORMED).isNull()).drop(MALFORMED)


def filter_malformed(fields: DataFrame) -> DataFrame:
    """Return the source file name and raw text of each malformed record."""
    malformed_df = fields.filter(col(MALFORMED).isNotNull())
    return malformed_df.select(source_file_name(), col(MALFORMED).alias("record_text"))


def source_file_name() -> Column:
    """Extract `file_name` from `file_path`, preferring a `file_name=...` partition value if present."""
    base_name = substring_index(FILE_PATH, "/", -1)
    partition_value = regexp_extract(FILE_PATH, f"/{FILE_NAME}=([^/]+)/", 1)
    # Decode partition values twice: they are escaped in the directory name and again in the URI.
    encoded_name = when(partition_value != "", _url_decode(partition_value)).otherwise(
        base_name
    )
    return _url_decode(encoded_name).alias(FILE_NAME)


def typed_postings(fields: DataFrame, schema: StructType = POSTING_SCHEMA) -> DataFrame:
    """Cast and reorder well-formed records to match `schema`, appending extra columns as strings."""
    postings_df = filter_well_formed(fields).drop(FILE_PATH, RECORD_POSITION)
    typed_cols = [
        parse_as(column(field.name), field.dataType).alias(field.name)
        for field in schema
        if field.name in postings_df.columns
    ]
    extra_cols = [
        column(name) for name in postings_df.columns if name not in schema.names
    ]
    return postings_df.select(*typed_cols, *extra_cols)


def write_csv(frame: DataFrame, path: str, *, byte_order_mark: bool = True) -> None:
    """Create or overwrite a directory of UTF-8 CSV files, each with a header.

    Null, NaN and empty strings are written as empty fields. Spreadsheets need the byte-order mark to
    recognize UTF-8; Spark has no option for it, so it is prepended to the first column name.
    """
    float_cols = {
        field.name: nan_to_null(column(field.name)).cast(field.dataType)
        for field in frame.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    first_col, *other_cols = frame.columns
    output_df = frame.withColumns(float_cols).toDF(
        BYTE_ORDER_MARK * byte_order_mark + first_col, *other_cols
    )
    writer = output_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, header=True, emptyValue=""
    )
    writer.csv(require_safe_to_overwrite(frame.sparkSession, path))


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Unlike in external exports, tokens such as 'NA' are not read as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, header=True, multiLine=True)
        .schema(schema)
        .csv(path)
    )


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
