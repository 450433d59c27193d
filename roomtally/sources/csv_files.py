"""Read and write well-formed CSV files with a header row."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from roomtally import files
from roomtally.errors import MissingInputError, InvalidLocationError
from roomtally.functions.names import literal, quoted

# Strings that spreadsheets and data tools use to represent a missing value.
NULL_VALUES = (
    "",
    "NULL",
    "null",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quotes are escaped by doubling; backslashes and whitespace are treated literally.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so one task reads a whole file. This is about 20 MB of bookings.
ROWS_PER_FILE = 100_000

_EXPORT_FILE_PATTERN = re.compile(
    rf"/(part-[^/]*\.csv|_SUCCESS|_temporary|{files.OWNER_MARKER_PREFIX}\w+)$"
)

# Stricter than a cast, which would also accept padding, 'Infinity' or a trailing 'd'.
_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
}


def nullify_missing_sql(name: str, null_values: Sequence[str] = NULL_VALUES) -> str:
    """Return a SQL expression that replaces ``null_values`` in a string column with null."""
    column_sql = quoted(name)
    values_sql = ", ".join(map(literal, null_values))
    return (
        f"if({column_sql} IN ({values_sql}), NULL, {column_sql})"
        if null_values
        else column_sql
    )


def parse_number_sql(name: str, data_type: str) -> str:
    """Return a SQL expression that parses a string column as 'bigint' or 'double' (null if invalid)."""
    column_sql = quoted(name)
    return f"if({column_sql} RLIKE {literal(_NUMBER_PATTERNS[data_type])}, try_cast({column_sql} AS {data_type}), NULL)"


def write_csv(df: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Export a DataFrame as CSV part files with headers, replacing any previous export.

    Nulls are written as empty fields and empty strings as two quotes, so they stay distinguishable.
    Raises InvalidLocationError if the folder contains anything other than an export. The previous
    export stays in place until the new one is complete, and is then swapped out as in
    ``files.switch``. Each file holds at most ``rows_per_file`` rows.
    """
    for path in files.glob_paths(df.sparkSession, files.join_path(folder, "*")):
        if not _EXPORT_FILE_PATTERN.search(path):
            raise InvalidLocationError(
                f"{folder} is not an earlier export: it holds {path}"
            )
    with files.replacing(df.sparkSession, folder) as staging_path:
        writer = df.write.options(**CSV_OPTIONS, header=True, lineSep="\n")
        writer.option("maxRecordsPerFile", rows_per_file).csv(staging_path, "append")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_spellings: Sequence[str] = NULL_VALUES,
    line_ending: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row. Quoted fields may contain commas.

    With ``multi_line`` they may also contain line breaks, but the files are no longer splittable.
    A value that does not match ``schema`` fails the job. Without a schema, an extra pass infers
    the narrowest of bigint, double and string that fits all values of each column.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"There are no CSV files at {path}")
    # Use a unique nullValue sentinel, or Spark would also read quoted empty fields as null.
    reader = spark.read.options(**CSV_OPTIONS, header=True, nullValue=uuid.uuid4().hex)
    reader = reader.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(
            StructType([StructField(n, StringType()) for n in schema.names])
        )
    raw_df = reader.csv(path, mode="FAILFAST", enforceSchema=False, lineSep=line_ending)
    columns = raw_df.columns
    string_df = raw_df.selectExpr(
        *(nullify_missing_sql(name, null_spellings) for name in columns)
    ).toDF(*columns)
    data_types = (
        [f.dataType.simpleString() for f in schema]
        if schema
        else _infer_column_types(string_df)
    )
    casts = (
        f"cast({quoted(name)} AS {data_type})"
        for name, data_type in zip(columns, data_types)
    )
    return string_df.selectExpr(*casts).toDF(*columns)


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back exactly the rows exported by ``write_csv``."""
    return read_csv(
        spark, folder, schema, null_spellings=(), line_ending="\n", multi_line=True
    )


def _infer_column_types(string_df: DataFrame) -> Sequence[str]:
    def infer_type_sql(name: str) -> str:
        when_clauses = " ".join(
            f"WHEN count({parse_number_sql(name, data_type)}) THEN '{data_type}'"
            for data_type in _NUMBER_PATTERNS
        )
        return f"CASE count({quoted(name)}) {when_clauses} ELSE 'string' END"

    return string_df.selectExpr(*map(infer_type_sql, string_df.columns)).first()
