"""Access to the telemetry tables of a collection folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Snapshot tables
hold one capture of a monitoring view per ``(instance_id, snapshot_ts)``; a
capture may have been stored twice, so readers that count rows go through
:func:`dedup`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import full_uri, is_dir

SNAPSHOT = ["instance_id", "snapshot_ts"]

# Natural key of each snapshot table inside one snapshot.
SNAPSHOT_KEYS = {
    "dbspaces": ["dbsnum"],
    "dbchunks": ["chknum"],
    "partition_snapshots": ["partnum"],
    "session_snapshots": ["sid"],
    "thread_snapshots": ["tid"],
    "lock_snapshots": ["address"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections prune the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def dedup(df: DataFrame, keys: list[str], cluster: list[str] | None = None) -> DataFrame:
    """Drop stored copies: rows equal in ``keys`` are copies of one another.

    With ``cluster`` (a prefix of the later grouping or join keys) the rows are
    first hash-partitioned on it, so the de-duplication and the operator that
    follows share one shuffle instead of two.
    """
    if cluster:
        df = df.repartition(*cluster)
    return df.dropDuplicates(keys)


def snapshot_table(spark: SparkSession, root: str, name: str,
                   cluster: list[str] | None = None) -> DataFrame:
    """A snapshot table with re-stored copies removed."""
    return dedup(read_table(spark, root, name), SNAPSHOT + SNAPSHOT_KEYS[name], cluster)


def write_by_day(rows: DataFrame, path: str) -> None:
    """Store ``rows`` as a table partitioned by ``instance_id`` and ``day``; a rerun replaces the days it covers.

    All rows of an instance and day must be in one partition of ``rows``.  A
    fleet has very many such folders, each with few rows.  On a mounted disk
    Hadoop starts a process for every folder and file it makes, which takes
    far longer than writing the rows, so a new table there is written with
    Arrow.  Elsewhere, and over an existing table, Spark's writer is used.
    """
    spark = rows.sparkSession
    uri = full_uri(spark, path)
    if uri.startswith("file:") and not is_dir(spark, path):
        _write_new_table(rows, uri)
    else:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("instance_id", "day").parquet(path))


def _write_new_table(rows: DataFrame, uri: str) -> None:
    """Write every folder below a new one beside ``uri``, which takes its place once all rows are stored."""
    parent, name = uri.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_{name}-{uuid.uuid4().hex}"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            folders, start = pc.run_end_encode(batch.column(0)), 0
            data = batch.select(batch.schema.names[1:])
            for folder, end in zip(folders.values.to_pylist(), folders.run_ends.to_pylist()):
                yield folder, data.slice(start, end - start)
                start = end

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(staging)
        for folder, pieces in groupby(runs(batches), key=lambda run: run[0]):
            store.create_dir(f"{root}/{folder}", recursive=True)
            # Readers skip hidden files, so one that a stopped task leaves half written does no harm.
            part = f"{root}/{folder}/.{uuid.uuid4().hex}"
            _, piece = next(pieces)
            with pq.ParquetWriter(part, piece.schema, filesystem=store) as out:
                out.write_batch(piece)
                for _, piece in pieces:
                    out.write_batch(piece)
            store.move(part, f"{root}/{folder}/part-0.parquet")
        yield from ()

    def level(column: str) -> F.Column:
        value = F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        return F.concat(F.lit(f"{column}="), value)

    store, root = fs.FileSystem.from_uri(staging)
    store.create_dir(root, recursive=True)
    try:
        (rows.select(F.concat_ws("/", level("instance_id"), level("day")).alias("_folder"), "*")
         .drop("instance_id", "day").sortWithinPartitions("_folder")
         .mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save())
        store.open_output_stream(f"{root}/_SUCCESS").close()
        store.move(root, fs.FileSystem.from_uri(uri)[1])
    except BaseException:
        store.delete_dir(root)
        raise
