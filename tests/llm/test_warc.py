"""Archives written and read back, and damaged records made up for the test."""

import base64
import hashlib
import tempfile

import pytest
import zstandard

from txmetrics.llm import warc

PAGES = "page_id long, url string, payload binary, refers_to string"


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"


def _pages():
    body = [f"<html><p>Page {i % 60} about rivers and bridges {'x' * (i % 60)}</p></html>".encode() for i in range(300)]
    odd = [None, b"", b"\r\n\r\nWARC/1.1", b"\xff\x00P*M\x18\x00\x00\x00\x00", b"long " * 400_000]
    rows = [(i, f"http://site/{i}", b) for i, b in enumerate(body + odd)]
    return rows + [(400, None, b"once"), (401, "http://a\r\nb c", b"twice"), (401, "http://a\r\nb c", b"twice"), (None, "u", b"twice")]


@pytest.mark.parametrize("least_bytes,broadcast_rows", [(0, 20_000), (60, 20_000), (0, 10)])
def test_pages_come_back_with_their_first_copies(spark, monkeypatch, least_bytes, broadcast_rows):
    monkeypatch.setattr(warc, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(warc, "BATCH_BYTES", 5000)
    pages, path = _pages(), _folder()
    table = spark.createDataFrame([(i, u, None if b is None else bytearray(b), "x") for i, u, b in pages], PAGES).repartition(3)
    warc.write_archives(table, path, least_bytes)
    greatest = {}
    for i, _, body in pages:
        if len(body or b"") >= least_bytes:
            greatest[body or b""] = max(greatest.get(body or b"", -1), -1 if i is None else i)
    wanted = []
    for i, _, body in pages:
        body = body or b""
        first = greatest.get(body, i)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        kept = first == i
        wanted.append((warc.record_id(i), "response" if kept else "revisit", None if kept else warc.record_id(first), len(body), digest, body if kept else None))
    rows = warc.read_archives(spark, path).collect()
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert {r.fault for r in rows} == {None}
    assert {r.target_uri for r in rows if r.record_id == "urn:page:401"} == {"http://a%0D%0Ab%20c"}


def test_an_empty_table_gives_no_records(spark):
    path = _folder()
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0


def test_every_archive_is_plain_zstandard_behind_its_dictionary(spark):
    path = _folder()
    warc.write_archives(spark.createDataFrame([(i, u, b, "") for i, u, b in _pages()[:300]], PAGES).coalesce(1), path)
    content = bytes(spark.read.format("binaryFile").load(path).first().content)
    assert int.from_bytes(content[:4], "little") == 0x184D2A5D
    size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(content[8 : 8 + size]))
    text = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and text.count(b"WARC-Record-ID") == 300


def test_faults_are_told_and_later_records_are_read(spark, tmp_path):
    sound = warc._record(1, "http://a", b"text", None, "2024-01-01T00:00:00Z")
    records = [
        sound,
        sound.replace(b"WARC/1.1", b"WARC/9"),
        sound.replace(b"WARC-Date", b"Date"),
        sound + b"more",
        sound.replace(b"text\r\n\r\n", b"next\r\n\r\n"),
        sound.replace(b"Content-Length: 4", b"Content-Length: 5"),
        sound,
    ]
    frames = [zstandard.compress(r) for r in records]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames) + frames[0][:-3])
    rows = sorted(warc.read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.position)
    assert [r.fault for r in rows] == [
        None, "unknown version", "no warc-date", "wrong content-length", "wrong payload digest", "wrong payload length", None, "damaged frame",
    ]
