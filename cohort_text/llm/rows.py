"""Steps that the text operators share: reading documents, adding columns computed from
whole texts in Arrow batches, and writing intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cohort_text.plans import storage
from cohort_text.sources.tables import read_table, spread

# Bytes of text or items of lists that one Python worker turns into objects at once.
SLICE_SIZE = 1_000_000
# Most values (rows times fields) of a written table that are sent to every executor; beyond it
# joins shuffle.
BROADCAST_VALUES = 2_000_000
# Most distinct words whose hashes or weights one worker remembers.
WORD_MEMORY = 1_000_000
# Without it, shuffle files stay until the JVM happens to collect the query that wrote them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_passing: ContextVar[dict[str, DataFrame] | None] = ContextVar("passing", default=None)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table, spread over the task slots."""
    return spread(read_table(spark, folder, "documents"))


@contextmanager
def passing_tables() -> Iterator[None]:
    """Removes at its end the tables that were :func:`saved` inside it, but for lasting ones."""
    made: dict[str, DataFrame] = {}
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path, table in made.items():
            storage.remove_table(table.sparkSession, path)


def removed(*tables: DataFrame) -> None:
    """Removes tables that were :func:`saved` inside :func:`passing_tables` before its end; lasting ones
    stay, and so do all others."""
    made = _passing.get() or {}
    for path in [path for path, table in made.items() if any(table is t for t in tables)]:
        storage.remove_table(made.pop(path).sparkSession, path)


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Removes the shuffle files of each query that runs inside it as soon as the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back: later
    steps neither repeat its work nor depend on an executor's disk, which keeps none of it."""
    path = storage.work_dir(df.sparkSession, name)
    made = None if lasting else _passing.get()
    if made is not None:
        made[path] = df
    with _shuffle_files_removed(df.sparkSession):
        table = storage.write_table(df, path)
    if made is not None:
        made[path] = table
    return table


def _fields(kind: T.DataType) -> int:
    return sum(_fields(f.dataType) for f in kind) if isinstance(kind, T.StructType) else 1


def small(df: DataFrame) -> DataFrame:
    """A :func:`saved` table, marked for broadcast if its rows (counted from the file footers)
    hold no more than ``BROADCAST_VALUES``; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() * max(_fields(df.schema), 2) <= BROADCAST_VALUES else df


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows of a text or list column with about ``SLICE_SIZE`` bytes or items each."""
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    ends = np.cumsum(length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_SIZE, "right")))
        yield start, stop
        start = stop


def with_columns(df: DataFrame, fields: str, step: Callable[[], Callable],
                 inputs: tuple[str, ...] = ("text",), drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with new columns computed in Arrow batches, without a shuffle.

    ``step`` is called once per task and returns a function from one list per input
    column to one sequence per new column.  New columns replace columns of the same name
    (compared without case); columns named in ``drop`` are not returned.
    """
    added = T.StructType.fromDDL(fields)
    gone = {f.name.lower() for f in added} | {c.lower() for c in drop}
    kept = [c for c in df.columns if c.lower() not in gone]
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       *[F.col(f"`{c}`").alias(f"__in{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([*source.schema.fields[:len(kept)], *added.fields])
    kinds, width = [to_arrow_type(f.dataType) for f in added], len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = step()
        for batch in batches:
            read = [batch.column(width + i) for i in range(len(inputs))]
            for a, b in _slices(read[0]):
                new = compute(*[column.slice(a, b - a).to_pylist() for column in read])
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, type=kind)
                          for x, kind in zip(new, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:width], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def folded(df: DataFrame, key: str, order: str, inputs: tuple[str, ...], fields: str, start: Callable) -> DataFrame:
    """One row ``(key, fields...)`` per ``key``, from its rows one by one in the given order.

    ``start()`` returns an object with ``add(*inputs)`` and ``result()``, a tuple.  Rows are
    sorted on disk where need be and stream past: a key's rows are never held in memory together.
    """
    source = df.select(key, order, *inputs).repartition(key).sortWithinPartitions(key, order)
    schema = T.StructType([df.schema[key], *T.StructType.fromDDL(fields).fields])
    kinds = [to_arrow_type(f.dataType) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=kind) for c, kind in zip(zip(*done, strict=True), kinds, strict=True)],
                                              names=schema.names)
        for batch in batches:
            for a, b in _slices(batch.column(2)):
                for k, _, *values in zip(*[column.slice(a, b - a).to_pylist() for column in batch.columns], strict=True):
                    if state is None or k != current:
                        if state is not None:
                            done.append((current, *state.result()))
                        current, state = k, start()
                    state.add(*values)
                if done:
                    yield out()
                    done.clear()
        if state is not None:
            done.append((current, *state.result()))
            yield out()

    return source.mapInArrow(run, schema)


def collected(df: DataFrame) -> pd.DataFrame:
    """``df``, of bounded size, on the driver; each list is a view into one flat array, so that
    its items never become Python objects."""
    table, columns = df.toArrow().combine_chunks(), {}
    for name in table.column_names:
        column = table[name]
        if pa.types.is_list(column.type):
            views = np.empty(len(column), object)
            views[:] = [None if x.values is None else x.values.to_numpy(zero_copy_only=False) for x in column]
            columns[name] = views
        else:
            columns[name] = column.to_pandas()
    return pd.DataFrame(columns)


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to ``WORD_MEMORY`` words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ascii_words(text: str | None) -> list[bytes]:
    """Words between white space (space and the controls 9 to 13), A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()
