"""Lines that many documents share, found by sorted hashes and dropped by per-document bitmaps.

Every line becomes a hash with its document and position.  The hashes are
range-partitioned and sorted, so that tasks stream over each line's occurrences
in order; a line that half of all documents share is spread over many tasks.
Texts stay where they are: what comes back for a document is one bit a line.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from fleetscope.session import checkpoint_root

BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]


def _keys(text: Column) -> Column:
    """Every line without white space at its ends and with A-Z lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _judge(min_docs: int, keep_first: bool):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences to drop, from sorted ones.

        A line at the edge of a batch may go on in another batch or task, so all its occurrences are
        returned, with 1 in ``opens`` for the first in each document; they are counted afterwards.
        """
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc, at = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc", "at"))
            new_key = np.append(True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]))
            new_doc = new_key | np.append(True, doc[1:] != doc[:-1])
            new_doc[0] = last != (h1[0], h2[0], doc[0])
            last = h1[-1], h2[-1], doc[-1]
            key = np.cumsum(new_key) - 1
            edge = (key == 0) | (key == key[-1])
            drop = np.bincount(key, new_doc)[key] >= min_docs
            if keep_first:                           # a repeated row has the first occurrence more than once
                first = np.flatnonzero(new_key)[key]
                drop &= (doc != doc[first]) | (at != at[first])
            keep = edge | drop
            yield pa.RecordBatch.from_arrays(
                [pa.array(h1[keep]), pa.array(h2[keep]), pa.array(doc[keep]), pa.array(at[keep]),
                 pa.array(new_doc[keep].astype(np.int32), mask=~edge[keep])], [*HASH, "doc", "at", "opens"])

    return judge


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """One bit a line, 1 to keep it, compressed."""
    out = []
    for n, gone in zip(lines, dropped, strict=True):
        bits = np.ones(n, dtype=np.uint8)
        if gone is not None:
            bits[gone] = 0
        out.append(zlib.compress(np.packbits(bits).tobytes()))
    return pd.Series(out)


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of a text whose bit in ``keep`` is 1, joined by line breaks."""
    out = []
    for t, packed in zip(text, keep, strict=True):
        lines = (t or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8), count=len(lines))
        out.append("\n".join(line for line, bit in zip(lines, bits, strict=True) if bit))
    return pd.Series(out)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 2,
                 keep_first: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``(id_col, text_col, n_lines, n_dropped, keep)``.

    ``keep`` has a bit for each line of the whole text, 0 for repeated ones;
    :func:`kept_text` applies it.  Lines are repeated if at least ``min_docs``
    documents hold them, whatever their case (A-Z) and outer white space; lines
    without anything else always stay.  ``keep_first`` keeps the occurrence in
    the smallest document, at its first place there.

    A null or empty text is one empty line.  Ids are integers.  Repeated rows
    are one document, and rows that share an id must share the text; rows
    without an id are one document for each text.  Other columns are not read.
    Leave ``text_col`` out of what you select and no text is shuffled.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")) \
        .withColumn("doc", F.coalesce(F.col("id").cast("long"), F.xxhash64("text")))
    lines = rows.select("doc", F.posexplode(_keys(text)).alias("at", "line")).filter("line <> ''") \
        .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc", "at")
    found = (lines.repartitionByRange(*HASH, "doc").sortWithinPartitions(*HASH, "doc", "at")
             .mapInArrow(_judge(min_docs, keep_first), "h1 long, h2 long, doc long, at int, opens int").checkpoint())
    open_lines = found.filter("opens is not null")
    totals = open_lines.groupBy(*HASH).agg(F.sum("opens").alias("docs"), F.min(F.struct("doc", "at")).alias("first")) \
        .filter(F.col("docs") >= min_docs)
    later = open_lines.join(totals, HASH)
    if keep_first:
        later = later.filter(F.struct("doc", "at") != F.col("first"))
    dropped = (found.filter("opens is null").select("doc", "at").unionByName(later.select("doc", "at"))
               .groupBy("doc").agg(F.collect_set("at").alias("dropped")))
    return (rows.withColumn("n_lines", F.size(F.split(text, "\n")).cast("long")).join(dropped, "doc", "left")
            .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_lines",
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    _bitmap("n_lines", "dropped").alias("keep")))
