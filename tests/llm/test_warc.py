import gzip
import hashlib

from rivulet.files import resolve
from rivulet.llm import warc
from rivulet.session import run_folder

PAGES = "page_id bigint, url string, html string"


def pages(spark):
    long = "<p>" + "payload " * 400_000
    rows = [(5, "http://a/x y", "é" * 60), (3, "http://a/1", "é" * 60), (9, None, "é" * 60), (2, "http://a/2", "short"), (1, "http://a/3", "short"),
            (4, "http://a/4\r\nX: y", None), (6, "http://a/5", ""), (7, "http://a/6", long), (8, "http://a/7", "a\r\n\r\nWARC/1.1\r\n\r\n" * 10),
            (None, "http://a/8", "no id")]
    return rows, spark.createDataFrame(rows, PAGES).selectExpr("*", "1 AS payload", "2 AS digest", "3 AS _row")


def test_round_trip(spark):
    rows, table = pages(spark)
    found = {r.page_id: r for r in warc.archived_pages(table, run_folder(spark, "test_warc")).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}


def test_chunks_carry_the_payload_and_its_digest(spark):
    rows, table = pages(spark)
    chunks = warc.read_archives(warc.write_archives(table, run_folder(spark, "test_warc"))).where("page_id = 7").orderBy("chunk").collect()
    assert len(chunks) > 3 and max(len(c.data) for c in chunks) <= warc.CHUNK_BYTES
    payload = b""
    for chunk in chunks:
        payload += bytes(chunk.data)
        assert chunk.digest_so_far == hashlib.sha256(payload).hexdigest() and chunk.bytes_so_far == len(payload)
    assert payload.decode() == dict((r[0], r[2]) for r in rows)[7]


def test_archives_are_plain_warc(spark):
    _, table = pages(spark)
    archives = warc.write_archives(table, run_folder(spark, "test_warc")).collect()
    assert sum(a.records for a in archives) == 10
    fs, path = resolve(archives[0].path)
    with fs.open_input_stream(path) as raw:
        lines = gzip.decompress(raw.read()).split(b"\r\n")
    assert lines[0] == b"WARC/1.1" and any(line.startswith(b"WARC-Record-ID: <urn:uuid:") for line in lines)


def test_empty_table(spark):
    assert warc.archived_pages(spark.createDataFrame([], PAGES), run_folder(spark, "test_warc")).count() == 0
