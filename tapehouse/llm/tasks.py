"""Running Python over Arrow batches without holding much of a partition in memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

_PYTHON_BATCH_ROWS = 64
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


class _PickleByValue:
    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Send a model of fixed size with its code to the workers, which each load it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_bytes(column: str = "text") -> Column:
    """A text as UTF-8; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def _use_small_batches(spark: SparkSession) -> None:
    """A worker needs several times its batch, and by default a batch is most of a partition.

    The setting is read when a job runs, so it stays in force. One that the user made is kept.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _values(array: pa.Array) -> Iterator[Any]:
    for start in range(0, len(array), _PYTHON_BATCH_ROWS):
        yield from array.slice(start, _PYTHON_BATCH_ROWS).to_pylist()


def map_text(
    function: Callable[[bytes], Any], result_type: str, column: str = "text"
) -> Column:
    """The value of ``function`` for the `text_bytes` of every row, computed batch by batch."""
    _use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in _values(texts)], arrow_type)

    # The mark stops Catalyst from copying the call into every filter and field that uses it.
    return apply.asNondeterministic()(text_bytes(column))


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 256,
) -> DataFrame:
    """Pass each partition through ``function`` as a stream of tuples."""
    _use_small_batches(rows.sparkSession)
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        results = iter(function(tuples))
        while chunk := list(islice(results, rows_per_batch)):
            columns = [
                pa.array(cells, kind)
                for cells, kind in zip(zip(*chunk), arrow_schema.types)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, spark_schema)
