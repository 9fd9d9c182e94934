"""Shared pieces of the text operators: column functions over whole texts and stored tables."""

import ctypes
import gc
import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from varloom.session import ensure_checkpoint_dir

# Texts turned into Python objects at a time; an Arrow batch may hold many long ones.
TEXTS_AT_ONCE = 256
# Results a task holds before it hands them on; much shorter pieces cost time.
RESULTS_AT_ONCE = 2048


def _give_back() -> None:
    """Return a finished task's memory to the system: Spark keeps Python workers, and the next step needs the room."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_function(start: Callable[[], Callable[[list[str]], list]], returns: str,
                  results_at_once: int = RESULTS_AT_ONCE) -> Callable[[Column | str], Column]:
    """A column function over text.

    ``start`` runs once per task and returns the function that maps a list of
    texts (null arrives as the empty text) to as many values of the SQL type
    ``returns``. Results longer than the texts are best handed on in shorter
    pieces than usual.
    """
    spark_type = _parse_datatype_string(returns)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _give_back()
        work = start()
        for batch in batches:
            for first in range(0, len(batch), results_at_once):
                piece, values = batch.slice(first, results_at_once), []
                for at in range(0, len(piece), TEXTS_AT_ONCE):
                    values += work([text or "" for text in piece.slice(at, TEXTS_AT_ONCE).to_pylist()])
                yield pa.array(values, arrow_type)
        work = batch = piece = values = None
        _give_back()

    return F.arrow_udf(run, spark_type)


def text_rows(texts: DataFrame, work: Callable[[Iterator[list[tuple]]], Iterator[list[tuple]]], returns: str) -> DataFrame:
    """Rows made from rows: ``work`` gets a task's rows in short lists and yields lists of rows of the schema ``returns``."""
    fields = _parse_datatype_string(returns).fields
    schema = pa.schema([(field.name, to_arrow_type(field.dataType)) for field in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (list(zip(*(column.to_pylist() for column in batch.slice(at, TEXTS_AT_ONCE).columns)))
                 for batch in batches for at in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for rows in work(parts):
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        parts = rows = None
        _give_back()

    return texts.mapInArrow(run, returns)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the session's shared folder and read back.

    Later steps read the stored rows, so neither a lost executor nor a second
    reader repeats the work before them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name not used before, under the session's shared folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
