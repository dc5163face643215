"""Web archives (WARC 1.1) written from and read back as Spark tables.

Archives are compressed record by record. A payload that equals an earlier one is written as a
revisit record that points to it. Reading gives a table of chunks: a payload of any size
arrives as numbered rows with the digest so far, so no record is ever held whole.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.files import open_output, resolve
from rivulet.llm.rows import dealt, from_files, store, with_address
from rivulet.session import ship_package

REVISIT_BYTES = 100  # smaller payloads are always written out
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20  # an archive is closed at this size, so that archives are read in parallel
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LISTED = "path string, records bigint, bytes bigint"
_CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int64()),
    ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def records(pages: DataFrame) -> DataFrame:
    """``pages`` as records to write: ``page_id``, ``url``, ``payload``, ``digest``, ``refers_to``.

    ``refers_to`` is the smallest ``page_id`` with the same payload, for every other page of at
    least ``REVISIT_BYTES``; such records carry no payload of their own. Of rows that repeat the
    smallest id, one is the response. A null page text is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = with_address(from_files(pages).select("page_id", "url", "html")).withColumn("payload", payload)
    facts = store(pages.select("_row", "page_id", F.octet_length("payload").alias("size"),
                               F.sha2("payload", 256).alias("digest")), "payloads")
    long = facts.where(F.col("size") >= REVISIT_BYTES)
    first = (long.groupBy("digest").agg(F.min(F.struct(F.col("page_id").isNull(), "page_id", "_row")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", F.col("first.page_id").alias("refers_to"), F.col("first._row").alias("kept")))
    revisits = store(long.join(dealt(first).hint("merge"), "digest").where("_row <> kept").select("_row", "refers_to"), "revisits")
    joined = pages.select("_row", "page_id", "url", "payload").join(revisits.withColumn("revisit", F.lit(True)), "_row", "left")
    return joined.select(
        "page_id", "url", F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"),
        F.coalesce("revisit", F.lit(False)).alias("revisit"), "refers_to")


def _head(row: dict, date: str) -> tuple[bytes, bytes]:
    """The record's own header and the start of its block."""
    block = _HTTP.format(row["size"]).encode()
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + len(row["payload"]),
        "Page-ID": row["page_id"],
    }
    if row["revisit"]:
        fields |= {"WARC-Profile": _PROFILE, "Refers-To-Page-ID": row["refers_to"]}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode(), block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Returns the list of archives: ``path``, ``records``, ``bytes``. Every attempt of a task
    writes files of its own, and only those of the attempts that counted are listed, so a lost
    executor leaves no record twice. An empty table gives an empty list.
    """
    ship_package(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count, size = None, None, 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

        for batch in batches:
            plain = batch.drop_columns(["payload"])
            for i, payload in enumerate(batch.column("payload")):
                data = memoryview(payload.as_buffer())
                head, block = _head(plain.slice(i, 1).to_pylist()[0] | {"payload": data}, date)
                if out is None:
                    path, count, size = posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz"), 0, 0
                    out = open_output(path)
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                pieces = [head, block, *(data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)), b"\r\n\r\n"]
                for packed in (*map(member.compress, pieces), member.flush()):
                    out.write(packed)
                    size += len(packed)
                count += 1
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return store(records(pages).mapInArrow(written, _LISTED), "archives")


def _fields(stream: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """The header fields up to an empty line, and the bytes they took."""
    found, taken = {}, 0
    while (line := stream.readline()).strip():
        taken += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, taken + len(line)


def _chunks(stream: gzip.GzipFile) -> Iterator[dict]:
    """The payload chunks of every record of an archive, in order."""
    number = lambda text: None if text is None else int(text)
    while stream.readline():  # the version line
        record, _ = _fields(stream)
        http, taken = _fields(stream)
        left = int(record["content-length"]) - taken
        digest, seen, chunk = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(CHUNK_BYTES, left - seen))
            if left > seen and not data:
                raise EOFError("the archive ends within a record")
            digest.update(data)
            seen += len(data)
            yield {"page_id": number(record.get("page-id")), "record_type": record["warc-type"],
                   "refers_to": number(record.get("refers-to-page-id")), "chunk": chunk, "data": data,
                   "bytes_so_far": seen, "digest_so_far": digest.hexdigest(), "last": seen == left,
                   "payload_bytes": int(http["content-length"]),
                   "payload_digest": record["warc-payload-digest"].removeprefix("sha256:")}
            chunk += 1
            if seen == left:
                break
        stream.readline()
        stream.readline()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            fs, inner = resolve(path)
            with fs.open_input_stream(inner) as raw, gzip.GzipFile(fileobj=raw) as stream:
                held, size = [], 0
                for chunk in _chunks(stream):
                    held.append(chunk)
                    size += len(chunk["data"]) + 200
                    if size >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _CHUNKS)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _CHUNKS)


def read_archives(archives: DataFrame) -> DataFrame:
    """The payloads in ``archives`` (column ``path``) as a table of chunks.

    One row per chunk: ``page_id``, ``record_type``, ``refers_to``, ``chunk`` (from 0), ``data``,
    ``bytes_so_far`` and ``digest_so_far`` (SHA-256 up to here), ``last``, and what the record
    states of its full payload: ``payload_bytes``, ``payload_digest``. A revisit has one empty
    chunk.
    """
    ship_package(archives.sparkSession)
    count = max(1, archives.count())
    kinds = "page_id bigint, record_type string, refers_to bigint, chunk bigint, data binary, bytes_so_far bigint, " \
            "digest_so_far string, last boolean, payload_bytes bigint, payload_digest string"
    return archives.select("path").repartition(count).mapInArrow(_read, kinds)


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives below ``folder``, read them back, and report every record.

    The digest and length of a response are those of the bytes read; a revisit states those of
    the payload it stands for.
    """
    last = read_archives(write_archives(pages, folder)).where("last")
    response = F.col("record_type") == "response"
    return last.select(
        "page_id", F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
