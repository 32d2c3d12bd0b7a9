"""The delimited unload text format: write tables as text and read them back.

A record is one line of fields, each followed by the separator (the last one
is optional on input).  A backslash escapes a backslash, the separator or a
newline; an empty field is NULL.  Timestamps are ``yyyy-MM-dd HH:mm:ss``.

Writing is a projection and a text write.  A record with escaped newlines spans
several lines of the file, so files are read by a data source of their own:
tasks take byte ranges, and each reads the records that begin in its range.  A
newline ends a record if the run of backslashes before it is even, which a task
can tell wherever its range begins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fleetscope.functions.columns import clock_text, clock_time
from fleetscope.session import full_uri

RANGE_BYTES = 64 << 20
CHUNK = 1 << 20
BATCH = 10_000
RECORD = re.compile(rb"((?:[^\\\n]++|\\.)*+)\n", re.S)


def _field_text(field: T.StructField, sep: str) -> F.Column:
    c = F.col(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = clock_text(c)
    elif isinstance(dtype, T.StringType):
        special = "[" + re.escape("\\" + sep + "\n") + "]"
        text = F.regexp_replace(c, f"({special})", r"\\$1")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("t")).when(~c, F.lit("f"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def to_unload_lines(df: DataFrame, sep: str = "|", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``line`` per row: every column's text followed by ``sep``."""
    parts = []
    for f in df.schema.fields:
        parts += [_field_text(f, sep), F.lit(sep)]
    return df.select(*keep, F.concat(*parts).alias("line"))


def write_unload(df: DataFrame, path: str, sep: str = "|", compression: str | None = None) -> None:
    """Write ``df`` as unload text files, optionally compressed (``gzip``)."""
    w = to_unload_lines(df, sep).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


@dataclass
class FileRange(InputPartition):
    """Bytes ``start`` to ``stop`` of a file of ``end`` bytes."""

    path: str
    start: int
    stop: int
    end: int


def records_in(read: Callable[[int], bytes], begin: int, start: int, stop: int) -> Iterator[bytes]:
    """Records that begin in [start, stop), from a stream at ``begin``.

    ``begin`` is ``start`` at the beginning of a file.  Elsewhere it is where the
    run of backslashes before the byte ahead of ``start`` begins, so that the
    record going on there can be skipped.
    """
    data, at, skip, more = b"", 0, begin < start, True
    while begin + at < stop:
        found = RECORD.match(data, at)
        if found is None and more:
            more = read(CHUNK)
            begin, data, at = begin + at, data[at:] + more, 0
            continue
        if found is None:                            # the last record of a file may lack its newline
            if data[at:] and not skip:
                yield data[at:]
            return
        if not skip:
            yield found[1]
        at, skip = found.end(), False


class UnloadReader(DataSourceReader):
    def __init__(self, uri: str, sep: str, range_bytes: int) -> None:
        self.uri, self.sep, self.range_bytes = uri, sep.encode(), range_bytes

    def partitions(self) -> list[FileRange]:
        store, root = fs.FileSystem.from_uri(self.uri)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        out = []
        for f in files:
            if not f.is_file or f.base_name[:1] in ("_", "."):
                continue
            step = self.range_bytes if f.extension not in ("gz", "bz2", "zst", "lz4") else max(f.size, 1)
            out += [FileRange(f.path, a, min(a + step, f.size), f.size) for a in range(0, f.size, step)]
        return out

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        if partition is None:                        # Spark asks for one even where there is no file
            return
        store, _ = fs.FileSystem.from_uri(self.uri)
        sep = re.escape(self.sep)
        field = re.compile(rb"((?:[^\\" + sep + rb"]++|\\.)*+)(?:" + sep + rb"|\Z)", re.S)
        escape = re.compile(rb"\\(.)", re.S)
        start, stop = partition.start, partition.stop
        if (start, stop) == (0, partition.end):      # a whole file, perhaps compressed
            source, begin, stop = store.open_input_stream(partition.path), 0, float("inf")
        else:
            source, begin = store.open_input_file(partition.path), start
            while start and begin > 0:
                piece = source.read_at(min(4096, begin), max(begin - 4096, 0)) if begin < start else b"\\"
                run = len(piece) - len(piece.rstrip(b"\\"))
                begin -= run
                if run < len(piece):
                    break
            source.seek(begin)
        with source:
            rows: list[list[str | None]] = []
            for record in records_in(source.read, begin, start, stop):
                if record:
                    fields = field.findall(record)
                    if not fields[-1]:               # after the last separator
                        fields.pop()
                    rows.append([(escape.sub(rb"\1", f) if b"\\" in f else f).decode("utf-8", "replace") or None
                                 for f in fields])
                if len(rows) == BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["fields"])
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["fields"])


class UnloadSource(DataSource):
    """Records of unload text files as ``fields array<string>``, escapes resolved, empty fields NULL."""

    @classmethod
    def name(cls) -> str:
        return "unload"

    def schema(self) -> str:
        return "fields array<string>"

    def reader(self, schema: T.StructType) -> UnloadReader:
        return UnloadReader(self.options["path"], self.options.get("sep", "|"), int(self.options["rangeBytes"]))


def _typed(text: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return clock_time(text).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "t", True).when(text == "f", False)
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def read_unload(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|",
                range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read unload text files below ``path`` into typed rows.

    Fields beyond the schema are ignored and missing ones are NULL, as are
    values that do not fit their type.  Files are split into ranges of
    ``range_bytes``; compressed files are read whole, as a stream.
    """
    spark.dataSource.register(UnloadSource)
    records = spark.read.format("unload").option("sep", sep).option("rangeBytes", range_bytes).load(full_uri(spark, path))
    return records.select(*[_typed(F.get("fields", F.lit(i)), f.dataType).alias(f.name)
                            for i, f in enumerate(schema.fields)])
