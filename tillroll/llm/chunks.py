"""Helpers for applying vectorized transforms to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillroll.llm.arrays import slices_by_size

CHUNK_BYTES = 2**19
# Per-row overhead that keeps a default-sized chunk under 2**12 rows, however short the texts are.
_ROW_BYTES = 256

BatchTransform = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]


def chunk_texts(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split text batches at row boundaries into chunks of about `chunk_bytes`. Nulls become empty strings."""
    for texts in batches:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for row_slice in slices_by_size(sizes + _ROW_BYTES, chunk_bytes):
            yield texts[row_slice].fill_null("")


def make_batch_udf(
    spark: SparkSession, func: BatchTransform, result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a batch transform, which must yield as many rows in total as it receives.

    The transform is broadcast together with any model it is bound to. Only the input column is sent to Python
    and no shuffle is needed. The UDF is marked non-deterministic only to stop Spark from evaluating it twice
    when its result is used in a filter.
    """
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from cloudpickle.loads(broadcast_func.value)(batches)

    return arrow_udf(transform_batches, result_type).asNondeterministic()


def make_text_udf(
    spark: SparkSession,
    func: BatchTransform,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Like `make_batch_udf`, with input split by `chunk_texts`. Invalid UTF-8 becomes replacement characters."""
    batch_udf = make_batch_udf(
        spark, lambda batches: func(chunk_texts(batches, chunk_bytes)), result_type
    )
    return lambda text: batch_udf(make_valid_utf8(text))
