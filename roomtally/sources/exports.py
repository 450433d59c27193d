"""Parse the hotels' CSV exports: one booking per line, mixed with headers, junk and malformed records.

The files are read as text lines, which lets Spark split even a single large file across many
tasks, and each line is parsed against the declared booking schema. No line is dropped: each is
marked as skipped, accepted, or rejected with a reason.

An export is either a single file or a ``file_name=<name>`` folder of part files ordered by name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roomtally import files
from roomtally.errors import MissingInputError
from roomtally.operators.joins import Lookup, lookup_join
from roomtally.operators.ranking import with_global_row_number, with_running_total
from roomtally.schema import BOOKING_COLUMNS, BOOKING_SCHEMA, ROW_ID
from roomtally.scratch import create_scratch_dir, staged
from roomtally.sources.csv_files import parse_number_sql, nullify_missing_sql
from roomtally.sources.feeds import create_landing_reader

HEADER_PREFIX = "hotel,"

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_NUMERIC_COLUMN_TYPES = {
    field.name: field.dataType.simpleString()
    for field in BOOKING_SCHEMA
    if not isinstance(field.dataType, StringType)
}
_SPLIT_KEYS = ("file_name", "_path", "_split_start")
# Spark's directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Matches a field and its leading comma. Only a quote at the field's start escapes commas, up to the
# closing quote or end of line. Possessive quantifiers avoid backtracking, so lines can be any length.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def read_exports(
    spark: SparkSession, source: str, archive_df: DataFrame | None = None
) -> DataFrame:
    """Read and parse the exports at a path, adding a ``line_id`` that preserves line order.

    Files are ordered by name. If they were restored from ``archive_df``, its original line ids
    are used instead, since those may not follow file name order.
    """
    if not files.exists(spark, source):
        raise MissingInputError(f"There are no CSV exports at {source}")
    parsed_df = parse_with_line_ids(
        _add_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(source))
    )
    if archive_df is None:
        return parsed_df
    sort_keys = ["file_name", "line_id"]
    line_ids_df = with_global_row_number(
        archive_df.select(sort_keys), sort_keys, "_place"
    ).drop("file_name")
    indexed_df = parsed_df.withColumnRenamed("line_id", "_place")
    return (
        Lookup(line_ids_df, ["_place"])
        .join_to(indexed_df, unique=True)
        .select(parsed_df.columns)
    )


def stream_export_lines(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from a landing folder, to be parsed per micro-batch by ``parse_with_line_ids``."""
    reader = create_landing_reader(spark, folder, files_per_batch).options(
        **_TEXT_OPTIONS
    )
    return _add_file_metadata(reader.text(folder))


def restore_exports(archive_df: DataFrame) -> str:
    """Restore archived lines to a temporary folder of CSV exports and return its path.

    A large export is written as multiple part files.
    """
    folder = files.join_path(
        create_scratch_dir(archive_df.sparkSession, "exports"), "landing"
    )
    sorted_df = archive_df.repartitionByRange("line_id").sortWithinPartitions(
        "file_name", "line_id"
    )
    sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )
    return folder


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding an ``outcome`` and the typed booking columns.

    A rejected line has a ``reason``: 'field_count', or 'bad_number' with the first ``bad_column``.
    """
    line = F.col("line_text")
    # The generator blocks predicate pushdown, which would re-split the line once per field.
    split_df = lines_df.select(
        "*", F.explode(F.array(_split_fields(line))).alias("_fields")
    )
    field_exprs = (
        f"get(_fields, {index}) AS {name}" for index, name in enumerate(BOOKING_COLUMNS)
    )
    fields_df = split_df.selectExpr("*", *field_exprs)
    numeric_exprs = (
        f"{parse_number_sql(name, data_type)} AS _{name}"
        for name, data_type in _NUMERIC_COLUMN_TYPES.items()
    )
    bad_column_clauses = " ".join(
        f"WHEN _{name} IS NULL AND {nullify_missing_sql(name)} IS NOT NULL THEN '{name}'"
        for name in _NUMERIC_COLUMN_TYPES
    )
    has_all_fields = F.size("_fields") == len(BOOKING_COLUMNS)
    reason = F.when(~has_all_fields, "field_count").when(
        F.isnotnull("bad_column"), "bad_number"
    )
    is_skipped = (line == "") | line.startswith(HEADER_PREFIX)
    outcome = (
        F.when(is_skipped, SKIPPED).when(reason.isNull(), ACCEPTED).otherwise(REJECTED)
    )
    booking_exprs = [
        (
            f"_{name} AS {name}"
            if name in _NUMERIC_COLUMN_TYPES
            else f"{nullify_missing_sql(name)} AS {name}"
        )
        for name in BOOKING_COLUMNS
    ]
    return (
        fields_df.selectExpr("*", *numeric_exprs)
        .withColumn(
            "bad_column",
            F.when(has_all_fields, F.expr(f"CASE {bad_column_clauses} END")),
        )
        .withColumns({"outcome": outcome, "reason": reason})
        .selectExpr(
            *lines_df.columns, "outcome", "reason", "bad_column", *booking_exprs
        )
    )


def _split_fields(line: Column) -> Column:
    """Split each line into fields independently. Quotes not enclosing a whole field are literal."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unescaped
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_with_line_ids(
    lines_df: DataFrame, pin: Callable[[DataFrame], DataFrame] = staged
) -> DataFrame:
    """Parse lines read from files and number them from 1, ordered by file name and position.

    A task reads its file split in order, so a line's id is its position in the split plus the
    line count of all earlier splits. The lines are not shuffled. ``pin`` materializes the parsed
    lines first, which keeps their positions stable and ensures the text is parsed only once.
    """
    indexed_df = parse_lines(
        lines_df.withColumn("_place", F.monotonically_increasing_id())
    )
    rejected_text = F.when(F.col("outcome") == REJECTED, F.col("line_text"))
    parsed_df = pin(indexed_df.withColumn("line_text", rejected_text))
    splits_df = parsed_df.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("lines"), F.max("_place").alias("last")
    )
    offsets_df = with_running_total(
        splits_df, _SPLIT_KEYS, "lines", "lines_so_far"
    ).select(*_SPLIT_KEYS, (F.col("lines_so_far") - F.col("last")).alias("_shift"))
    joined_df = lookup_join(parsed_df, offsets_df, _SPLIT_KEYS)
    output_columns = [name for name in parsed_df.columns if not name.startswith("_")]
    return joined_df.select(
        (F.col("_place") + F.col("_shift")).alias("line_id"), *output_columns
    )


def get_accepted_bookings(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the bookings from accepted lines, using ``line_id`` as their ``row_id``."""
    accepted_df = parsed_df.filter(F.col("outcome") == ACCEPTED)
    return accepted_df.select(
        F.col("line_id").alias(ROW_ID), *BOOKING_COLUMNS, *extra_columns
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    rejected_df = parsed_df.filter(F.col("outcome") == REJECTED)
    return rejected_df.select(
        "line_id", "file_name", "line_text", "reason", "bad_column"
    )


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's export name, file path and split offset, and strip any trailing carriage return."""
    path = F.col("_metadata.file_path")
    folder_name = F.regexp_substr(path, F.lit(r"file_name=[^/]*(?=/[^/]*$)"))
    # Spark percent-encodes the name twice: once for the partition directory and again for the URI.
    encoded_name = F.replace(
        F.substring_index(folder_name, "=", -1),
        F.lit(_HIVE_DEFAULT_PARTITION),
        F.lit(""),
    )
    export_name = F.coalesce(
        _percent_decode(_percent_decode(encoded_name)),
        _percent_decode(F.col("_metadata.file_name")),
    )
    line = F.col("value")
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        export_name.alias("file_name"),
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        stripped_line.alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
