"""Running a function of whole documents inside tasks, over Arrow and a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 512
BYTES_PER_BATCH = 2**22

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Item = TypeVar("Item")


def chunks(
    items: Iterable[Item], size: int, weight: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Consecutive items, in lists that end as soon as their weight reaches ``size``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += max(weight(item), 1)
        if total >= size:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's default size of an Arrow batch, unless the session has chosen one.

    A batch and its results are held several times over, outside the heap, by the JVM and by Python.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BYTES_PER_BATCH)


def _arrow_to_tuples(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    columns = list(columns)
    for start in range(0, len(columns[0]), ROWS_PER_SLICE):
        yield from zip(
            *(column.slice(start, ROWS_PER_SLICE).to_pylist() for column in columns)
        )


def _to_struct_arrays(
    rows: Iterable[tuple], kind: pa.StructType
) -> Iterator[pa.StructArray]:
    sized = [
        number
        for number, field in enumerate(kind)
        if not pa.types.is_primitive(field.type)
    ]

    def weight(row: tuple) -> int:
        return sum(
            [len(row[number]) for number in sized if row[number] is not None],
            BYTES_PER_BATCH // ROWS_PER_SLICE,
        )

    return (pa.array(some, kind) for some in chunks(rows, BYTES_PER_BATCH, weight))


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator."""
    _limit_arrow_batch_size(rows.sparkSession)
    kind = to_arrow_type(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row for batch in batches for row in _arrow_to_tuples(batch.columns)
        )
        return map(pa.RecordBatch.from_struct_array, _to_struct_arrays(results, kind))

    run.__name__ = function.__name__
    return rows.mapInArrow(run, schema)


def apply_row_udf(
    function: Callable[..., tuple], schema: str, *arguments: Column
) -> Column:
    """A struct computed from each row's arguments. The row's other columns stay in the JVM."""
    _limit_arrow_batch_size(SparkSession.active())
    struct = StructType.fromDDL(schema)
    kind = to_arrow_type(struct)

    def run(*columns: pa.Array) -> pa.Array:
        results = (function(*row) for row in _arrow_to_tuples(columns))
        return pa.concat_arrays([pa.array([], kind), *_to_struct_arrays(results, kind)])

    run.__name__ = function.__name__
    # Otherwise the optimizer would run the function again for each filter on its result.
    return F.arrow_udf(run, struct).asNondeterministic()(*arguments)
