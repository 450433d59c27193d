"""Readers for the input tables used by the queries."""

from pyspark.sql import DataFrame, SparkSession

from roomtally import schema
from roomtally.session import apply_codegen_limit
from roomtally.sources.tables import Warehouse


def open_input_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the input warehouse, setting the session's codegen limit to suit its wide tables."""
    return Warehouse(apply_codegen_limit(spark), data_dir)


def raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = schema.RAW_BOOKINGS_SCHEMA.names
    return open_input_warehouse(spark, data_dir).read(schema.RAW_BOOKINGS, columns)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = schema.CSV_LINES_SCHEMA.names
    return open_input_warehouse(spark, data_dir).read(schema.CSV_LINES, columns)


def incoming_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = schema.INCOMING_BOOKINGS_SCHEMA.names
    return open_input_warehouse(spark, data_dir).read(schema.INCOMING_BOOKINGS, columns)


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = schema.STATUS_CHANGES_SCHEMA.names
    return open_input_warehouse(spark, data_dir).read(schema.STATUS_CHANGES, columns)


def room_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = schema.ROOM_TYPE_NAMES_SCHEMA.names
    return open_input_warehouse(spark, data_dir).read(schema.ROOM_TYPE_NAMES, columns)
