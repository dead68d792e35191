"""Helpers for running NumPy and Arrow code in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from aquifold.functions.arguments import quote_identifier

# Small enough that the arrays derived from one chunk of text fit in a CPU core's cache.
CHUNK_SIZE = 2**17
BATCH_BYTES = 8 * 2**20

_ROW_OVERHEAD = 16


def configure_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits narrow rows. Batches are allocated off-heap, and each is copied several times.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(BATCH_BYTES)))


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains a dot."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Split a string or list array into balanced chunks of whole rows, up to about ``chunk_size`` bytes or elements."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    row_sizes = lengths.astype(np.int64) + _ROW_OVERHEAD
    chunk_ids = (
        (np.cumsum(row_sizes) - 1)
        * (row_sizes.sum() // chunk_size + 1)
        // row_sizes.sum()
    )
    for start, end in pairwise([*find_run_starts(chunk_ids), len(values)]):
        yield values[start:end]


def iter_text_chunks(texts: Sequence[str]) -> Iterator[list[str]]:
    return (
        chunk.to_pylist() for chunk in iter_chunks(pa.array(texts, pa.large_string()))
    )


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: DataType | str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``function`` to ``values`` in an Arrow UDF, using :func:`iter_chunks`. Other columns stay in the JVM."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_chunks(batch, chunk_size))

    return F.arrow_udf(apply, return_type)(values)


def to_struct_array(**fields: Any) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    name = temp_column_name()
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


class _PickleByValue:
    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
