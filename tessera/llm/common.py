"""Helpers shared by the text operators: Arrow mapping of texts, row keys and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import new_work_dir

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<int>>": pa.list_(pa.list_(pa.int32())),
}

#: Bytes of text that one call of a text function gets, so its arrays stay small.
BLOCK_BYTES = 1 << 20


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // limit
    starts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(docs: DataFrame, text: str, fields: dict[str, str], start: Callable[[], Callable]) -> DataFrame:
    """``docs`` with the columns ``fields`` (name to type) computed from the column ``text``.

    ``start()`` runs once in each task and returns a function that takes a list of
    texts (None for null) and returns one list of values per field.  Columns of
    ``docs`` that have a name of ``fields`` are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in {f.lower() for f in fields}])
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    kinds = [ARROW_TYPES[kind] for kind in fields.values()]
    names = [*docs.columns, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = start()
        for batch in batches:
            for part in blocks(batch, text):
                values = score(part.column(text).to_pylist())
                new = [pa.array(v, kind) for v, kind in zip(values, kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    return docs.mapInArrow(run, T.StructType(docs.schema.fields + added.fields))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


#: The folders that ``stored`` made in this run.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, spark: SparkSession, step: str) -> DataFrame:
    """``df`` written to the shared work folder and read again, so later steps never recompute it."""
    path = new_work_dir(spark, step)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned, once all that was to be made of them is stored itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


#: Ids fall into so many slots when rows are filtered before a join; 64 slots make one number.
ID_SLOTS = 1 << 22


def id_slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ID_SLOTS))


def slot_map(ids: DataFrame, key: str) -> DataFrame:
    """A bit map of the slots of all ``ids``: id_word and its id_bits, at most ``ID_SLOTS`` / 64 rows."""
    slots = ids.select(id_slot(key).alias("slot"))
    bits = slots.select(F.shiftright("slot", 6).alias("id_word"), F.expr("shiftleft(1L, int(slot & 63))").alias("id_bit"))
    return bits.groupBy("id_word").agg(F.bit_or("id_bit").alias("id_bits"))


def rows_near(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` falls into the slot of one in ``ids``: all that are wanted and few others.

    No row is shuffled; what is broadcast is the bit map of the slots.
    """
    slot = id_slot(key)
    hit = (F.shiftright(slot, 6) == F.col("id_word")) & (F.getbit("id_bits", slot.bitwiseAND(63).cast("int")) == 1)
    return rows.join(F.broadcast(slot_map(ids, key)), hit, "left_semi")


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``rows`` whose ``key`` is in ``ids``; few others are shuffled for it."""
    return rows_near(rows, ids, key).join(ids.select(key).distinct(), key, "left_semi")
