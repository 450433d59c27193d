"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roomtally.functions.names import quoted
from roomtally.llm.arrays import CHUNK_BYTES, iter_chunk_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Fields = Mapping[str, Any]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once; Spark would recompute it in array lambdas."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_keys(df: DataFrame, *keys: Column) -> DataFrame:
    """Keep the row with the lowest content hash per key. Each task shuffles one row per key."""
    rank_column = make_temp_column_name(df, "rank")
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(content_hash))
    return (
        df.withColumn(rank_column, rank)
        .where(F.col(rank_column) == 1)
        .drop(rank_column)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_column = make_temp_column_name(df, "fields")
    nested_df = df.withColumn(temp_column, struct)
    fields = nested_df.schema[temp_column].dataType.names
    return nested_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def map_texts(
    texts: Column, schema: str, process_chunk: Callable[[pa.Array], Fields]
) -> Column:
    """Map each text to a struct with an Arrow UDF.

    ``process_chunk`` receives a size-limited chunk of texts and returns one array per field.
    """
    return map_texts_with_setup(texts, schema, lambda: process_chunk)


def map_texts_with_setup(
    texts: Column,
    schema: str,
    setup: Callable[[], Callable[[pa.Array], Fields]],
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like ``map_texts``, but call ``setup`` once per task to build the mapping function."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = setup()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_bytes):
                result = process_chunk(batch[chunk_slice])
                arrays = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(texts)
