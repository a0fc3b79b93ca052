"""Run NumPy code over text in size-bounded slices, regardless of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noonhouse.llm.arrays import slice_by_size

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 64


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``slice_bytes``; an oversized text gets its own."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF to a text column, which must not contain nulls."""

    @arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_texts(batch):
                yield func(batch[row_slice])

    return process_slices(texts)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Run ``func`` via ``mapInArrow``, casting each list of columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    return df.mapInArrow(apply_and_cast, spark_schema)


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to output columns with ``func``. ``text`` must be non-null."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_batches(df, process_slices, schema)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's type string, for declaring pass-through columns in an output schema."""
    return df.schema[column].dataType.simpleString()
