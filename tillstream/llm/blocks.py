"""Helpers for passing rows to Python in size-bounded blocks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 4 << 20

Value = TypeVar("Value", bound=Sized)


def batch_by_size(values: Iterable[Value], target_size: int) -> Iterator[list[Value]]:
    """Batch values in order, flushing once their total length reaches ``target_size``.

    Values are never split, so a batch can exceed the target.
    """
    batch, batch_size = [], 0
    for value in values:
        batch.append(value)
        batch_size += len(value)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], pa.Array | list],
    return_type: pa.DataType,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of UTF-8 texts in an Arrow UDF.

    ``func`` must return one value per text. Nulls are passed as empty bytes.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in batch_by_size(
                (value.as_py() or b"" for value in batch), block_bytes
            ):
                yield pa.array(func(block), return_type)
                # Arrow's pool retains freed pages; release them so NumPy can use them next block.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    map_udf = F.arrow_udf(
        map_batches, from_arrow_type(return_type)
    ).asNondeterministic()
    return map_udf((F.col(text) if isinstance(text, str) else text).cast("binary"))


def collect_in_blocks(
    df: DataFrame, row_bytes: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect distinct rows to the driver in hash-partitioned blocks of about ``block_bytes``.

    The total size is computed first. There is always at least one block, which may be empty.
    """
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks))
    return (df.where(block_id == i).distinct().toArrow() for i in range(num_blocks))
