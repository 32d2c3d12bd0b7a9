"""Web archives (WARC 1.1): parallel writing with duplicate payloads as revisits, and splittable reading.

Every record is a gzip member of its own.  Readers split the files into byte
ranges; a task looks for the gzip magic number in its range, keeps the places
where a member with a WARC header really begins, and reads the records that
start there, even when they end beyond the range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root, full_uri

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 64 << 20
CHUNK = 1 << 20
PIECE = 1 << 14
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIRST_LINE = b"WARC/1."
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


def plan_records(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, least_bytes: int = 100) -> DataFrame:
    """``(id, uri, payload, digest, refers_to)``: which record of equal payloads is the response.

    Of rows with equal payloads of at least ``least_bytes`` bytes the smallest
    id is the response; the others refer to it.  Shorter payloads never refer.
    A null payload is an empty one; rows that share an id are all kept.  Rows
    without an id are kept too, and refer to an equal payload that has one.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{uri_col}`").cast("string").alias("uri"),
                        F.encode(F.coalesce(F.col(f"`{payload_col}`"), F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("digest", "first"))
    return rows.join(shared, "digest", "left").select(
        "id", "uri", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to"))


def _member(record_id: str | None, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member: WARC headers, HTTP headers, and the payload unless it is found elsewhere."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{record_id or ''}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if uri is not None:
        head.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    raw = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records below ``folder``, one file per task, and return ``(path, bytes, records)`` per file.

    ``folder`` is on storage that all executors share.  A repeated or
    speculative task writes a file of its own, and only those of successful
    tasks are listed, so read the files from this list.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, size, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(path, compression=None) as out:
            for pdf in frames:
                for row in pdf.itertuples(index=False):
                    size += out.write(_member(row.id, row.uri, row.payload, row.digest, row.refers_to)) or 0
                    count += 1
            size = out.tell()
        yield pd.DataFrame({"path": [path], "bytes": [size], "records": [count]})

    named = records.select(F.col("id").cast("string"), "uri", "payload", "digest", F.col("refers_to").cast("string"))
    return named.mapInPandas(write, "path string, bytes long, records long")


def _member_at(source, at: int, piece: bytes) -> tuple[bytes, int] | None:
    """The record that begins at ``at`` with ``piece``, and its length in the file; None if no record begins there."""
    unpack, given = zlib.decompressobj(31), len(piece)
    try:
        body = [unpack.decompress(piece, len(FIRST_LINE))]
        if body[0] != FIRST_LINE:
            return None
        piece = unpack.unconsumed_tail
        while True:
            body.append(unpack.decompress(piece))
            if unpack.eof:
                return b"".join(body), given - len(unpack.unused_data)
            source.seek(at + given)
            if not (piece := source.read(PIECE)):
                return None
            given += len(piece)
    except zlib.error:
        return None


def _members_in(source, start: int, stop: int, end: int) -> Iterator[bytes]:
    """Records that begin in [start, stop) of a file of ``end`` bytes, in order."""
    at, window, offset = start, b"", start                       # window holds the bytes from offset on
    while at < stop:
        if (upto := offset + len(window)) < end and upto - at < PIECE:
            source.seek(at)
            window, offset = source.read(CHUNK), at
            upto = at + len(window)
        found = window.find(MAGIC, at - offset)
        if found < 0:
            if upto >= end:
                return
            at = upto - len(MAGIC) + 1
        elif upto < end and len(window) - found < PIECE:
            at = offset + found                                  # read on before deciding
        elif (at := offset + found) < stop:
            record = _member_at(source, at, window[found:found + PIECE])
            if record:
                yield record[0]
            at += record[1] if record else 1


def parse_record(raw: bytes) -> dict:
    """Fields of one record; a revisit's length comes from the HTTP headers it keeps."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    if kind == "revisit":
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        digest, payload = fields["warc-payload-digest"].removeprefix("sha256:"), None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()

    def name(field: str) -> str | None:
        return fields[field].strip("<>").removeprefix("urn:page:") or None if field in fields else None

    return {"record_id": name("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": payload}


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the listed files (``path``, ``bytes``), one row each, payload included for responses.

    ``folder`` names the storage the paths are on.  Damaged bytes between
    records are skipped.  A file without records gives no rows.
    """
    ranges = files.select("path", "bytes", F.explode(F.sequence(
        F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))
    tasks = max(ranges.count(), 1)      # rows this small would otherwise be merged into a few tasks

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for pdf in frames:
            for row in pdf.itertuples(index=False):
                rows, size = [], 0
                with store.open_input_file(row.path) as source:
                    for raw in _members_in(source, row.start, min(row.start + range_bytes, row.bytes), row.bytes):
                        rows.append(parse_record(raw))
                        size += len(raw)
                        if size > 8 * CHUNK:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return ranges.repartition(tasks).mapInPandas(read, RECORD)


def archive_folder(spark: SparkSession, name: str) -> str:
    """A new folder for archives in the session's shared checkpoint folder, as a URI of the storage Spark finds it on."""
    return full_uri(spark, f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}")
