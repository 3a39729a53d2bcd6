"""Utilities for running vectorized code on a task's rows in size-bounded chunks."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stakeline.workspace import ship_library

# Takes a chunk of texts and returns one value per text for each output field.
TextProcessor = Callable[[list[str]], Mapping[str, ArrayLike]]

# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
_CHUNK_BYTES = 2**18
_BYTES_PER_ROW = 256

# Several copies of each Arrow batch are held off-heap, where executor memory is limited.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap the Arrow batch size unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row slice and decoded strings for each chunk of ``texts``.

    Texts are never split, so a chunk may exceed the size limit by up to its longest text. Nulls
    become empty strings, and invalid UTF-8 bytes become the replacement character.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(raw).to_numpy() + _BYTES_PER_ROW)
    boundaries = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(raw)]):
        rows = slice(start, stop)
        yield rows, [text.decode(errors="replace") for text in raw[rows].to_pylist()]


def make_text_udf(
    spark: SparkSession, fields: str, processor_factory: Callable[[], TextProcessor]
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps text to a struct of ``fields``, with one processor per task."""
    configure_python_workers(spark)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = processor_factory()
        for batch in batches:
            results = [processor(texts) for _, texts in iter_text_chunks(batch)]
            columns = [
                pa.concat_arrays(
                    [pa.array(result[field.name], field.type) for result in results]
                )
                for field in arrow_fields
            ]
            yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        release_memory()

    return process_texts


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix, one vector per row."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
