"""Helpers shared by the text operators: reading, Arrow mapping, stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagbrew.session import shared_dir
from tagbrew.sources.tables import table_path

#: ASCII white space, as a character class body: space, tab, line feed, VT, form feed, CR.
SPACES = r"\x20\x09-\x0D"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of table ``name`` below ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def replaced(schema: T.StructType, fields: Sequence[T.StructField], drop: Sequence[str] = ()) -> T.StructType:
    """``schema`` without ``drop`` and without columns named like one of ``fields``, then ``fields``."""
    gone = {f.name.lower() for f in fields} | {d.lower() for d in drop}
    return T.StructType([f for f in schema.fields if f.name.lower() not in gone] + list(fields))


def parts(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``rows`` rows at most, so that a worker holds few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def small_batches(spark: SparkSession) -> None:
    """Let texts reach the Python workers in batches of a few megabytes, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def map_columns(
    df: DataFrame,
    inputs: Sequence[str],
    make: Callable[[], Callable[..., Sequence[pa.Array]]],
    fields: Sequence[T.StructField],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append ``fields`` computed from the ``inputs`` columns, one Arrow batch at a time.

    ``make`` runs once per task and returns a function from Python lists (one per input
    column) to one Arrow array per field. ``drop`` names columns that are not needed
    afterwards, so they are not sent back from the Python workers.
    """
    small_batches(df.sparkSession)
    schema = replaced(df.schema, fields, drop)
    kept = [f.name for f in schema.fields[: len(schema.fields) - len(fields)]]
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in parts(batches):
            made = compute(*(batch.column(c).to_pylist() for c in inputs))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names)

    return df.select(*dict.fromkeys([*kept, *inputs])).mapInArrow(run, schema)


_kept: dict[tuple, object] = {}


def worker_model(make: Callable[..., object], *args) -> object:
    """``make(*args)``, kept by a Python worker for its later tasks until they ask for another one.

    Workers serve one job after the other; so they hold the caches of one operator at a time.
    """
    key = (make, args)
    if key not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[key] = make(*args)
    return _kept[key]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared folder and read it from there.

    Later steps start from these files, so a lost executor costs no recomputation, and the
    planner knows the table's real size when it picks a join. The folder is new in each
    call and is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tagbrew/text/{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def byte_characters() -> list[str]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones stand for
    themselves, the others follow from code point 256 on."""
    plain = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    later = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(later)) for b in range(256)]
