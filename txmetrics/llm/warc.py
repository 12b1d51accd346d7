"""Web archives compressed with Zstandard: one frame a record, behind a dictionary that all records share.

An archive starts with a skippable frame that holds the dictionary.  Each
WARC record follows as a frame of its own, so that records can be read one by
one.  A page whose content was stored already becomes a ``revisit`` record: it
carries the headers of the first copy but not its content.

The reader loads the dictionary, decodes frame after frame and checks each
record's headers, lengths and digest.  What is wrong with a record stands in
its column ``fault``; the records after it are read all the same.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm.storage import BROADCAST_ROWS, checkpointed

#: First bytes of the frame that holds the dictionary, and of skippable frames in general (their last digit varies).
DICTIONARY_MAGIC, SKIPPABLE_MAGIC = 0x184D2A5D, 0x184D2A50
FRAME_MAGIC = zstandard.FRAME_HEADER
#: A skippable frame without content.  It stands between records, where Spark's text writer puts its line ends.
SEPARATOR = (SKIPPABLE_MAGIC.to_bytes(4, "little") + bytes(4)).decode("ascii")

#: The dictionary is trained on about so many pages, and at most so many bytes of each.
SAMPLE_PAGES, SAMPLE_BYTES = 500, 4096
DICTIONARY_BYTES = 1 << 15

#: Compressed bytes handed to the decoder at a time, and content that is gathered before it is passed on.
READ_BYTES, BATCH_BYTES = 1 << 16, 1 << 24
#: What a record's other fields are counted as.
ROW_BYTES = 500

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "archive string, position long, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, fault string"


def digest_text(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as payload digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing ------------------------------------------------------------------------------


def trained_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary for the payloads, from a bounded sample; empty if they are too few or too short."""
    # The share is set beforehand, so that no task sends the driver more than its part of the sample.
    share = SAMPLE_PAGES / max(pages.count(), SAMPLE_PAGES)
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = pages.where(drawn & (F.length("payload") > 0)).select(F.substring("payload", 1, SAMPLE_BYTES)).limit(2 * SAMPLE_PAGES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in sample.collect()]).as_bytes()
    except (zstandard.ZstdError, ValueError):  # raised where the sample is too small to learn from
        return b""


def _with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with ``refers_to``: the greatest ``page_id`` that has the same payload, null for that page itself.

    Only payloads that occur twice or more are looked up.  Where these are too
    many to broadcast, the most common ones still are: fewer than
    BROADCAST_ROWS payloads can each make up more than that part of all pages.
    """
    digests = pages.where(F.length("payload") >= least_bytes).groupBy(F.sha1("payload").alias("_digest"))
    copies = checkpointed(digests.agg(F.max("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    digest = F.when(F.length("payload") >= least_bytes, F.sha1("payload"))
    marked = pages.withColumn("_digest", digest)
    number, total = copies.agg(F.count(F.lit(1)), F.sum("_n")).first()
    if number <= BROADCAST_ROWS:
        found = marked.join(F.broadcast(copies.drop("_n")), "_digest", "left")
    else:
        common = F.col("_n") * BROADCAST_ROWS > total
        often = copies.where(common).select("_digest", F.col("_first").alias("_often"))
        rare = copies.where(~common).select(F.col("_digest").alias("_key"), F.col("_first").alias("_rare"))
        # Pages found in the first join get a key of their own, so that none of the second join's tasks gets them all.
        key = F.when(F.col("_often").isNull() & F.col("_digest").isNotNull(), F.col("_digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id")))
        found = marked.join(F.broadcast(often), "_digest", "left").withColumn("_key", key).join(rare, "_key", "left")
        found = found.withColumn("_first", F.coalesce("_often", "_rare"))
    return found.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))


def record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the payload as the answer to an HTTP request."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id(page_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest_text(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # signs that would end the line or the address are escaped
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes ``pages(page_id, url, payload)`` to archives in the new folder ``path``, one for each of Spark's parts.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the greatest ``page_id`` is stored whole and the others refer to it; equal
    rows with that id are all stored.  A null payload counts as empty, and
    other columns are ignored.  Files are written through Spark's own writer,
    so a lost executor leaves no half archive.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    dictionary = trained_dictionary(pages)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=data)
        packed = zstandard.ZstdCompressor().compress(dictionary)
        written = [DICTIONARY_MAGIC.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed] if dictionary else []
        size = 0
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*batch.columns):
                written.append(compressor.compress(_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)))
                size += len(written[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], names=["frame"])
                    written, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], names=["frame"])

    found = _with_first_copies(pages, least_bytes).mapInArrow(frames, "frame binary")
    found.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


# --- reading ------------------------------------------------------------------------------


def _frames(archive: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Start and decoded content of each frame; the content is None where an archive cannot be read any further."""
    decoder, at = zstandard.ZstdDecompressor(), 0
    while at < len(archive):
        start, magic = at, int.from_bytes(archive[at : at + 4], "little")
        if magic & ~0xF == SKIPPABLE_MAGIC:
            at += 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
            if magic == DICTIONARY_MAGIC and start == 0:
                content = bytes(archive[8:at])
                content = zstandard.ZstdDecompressor().decompress(content) if content[:4] == FRAME_MAGIC else content
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            continue
        frame, parts = decoder.decompressobj(), []
        try:
            while not frame.eof:
                piece = archive[at : at + READ_BYTES]
                if not piece:
                    raise zstandard.ZstdError("the archive ends within a frame")
                parts.append(frame.decompress(piece))
                at += len(piece)
        except zstandard.ZstdError:
            yield start, None
            return
        at -= len(frame.unused_data)
        yield start, b"".join(parts)


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parsed(record: bytes | None) -> dict:
    """The fields of one decoded record, with the first fault found in it."""
    if record is None:
        return {"fault": "damaged frame"}
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    headers = _headers(lines)
    found = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    if version not in VERSIONS:
        return found | {"fault": "unknown version"}
    if missing := [name for name in REQUIRED if not headers.get(name)]:
        return found | {"fault": f"no {missing[0]}"}
    length = headers["content-length"]
    if not (length.isascii() and length.isdigit()) or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return found | {"fault": "wrong content-length"}
    payload, stated = rest[:-4], None
    if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _headers(http.split(b"\r\n")[1:]).get("content-length")
    if found["record_type"] == "revisit":  # its length is that of the content it refers to
        return found | {"payload_bytes": int(stated) if stated and stated.isdigit() else None}
    found |= {"payload": payload, "payload_bytes": len(payload)}
    if stated and stated != str(len(payload)):
        return found | {"fault": "wrong payload length"}
    if found["payload_digest"] not in (None, digest_text(payload)):
        return found | {"fault": "wrong payload digest"}
    return found


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, with its place; ``payload`` stays null unless ``payloads``.

    ``fault`` is null for a sound record.  A damaged frame ends its archive,
    since the next frame cannot be found; a record with wrong headers does not.
    Archives without a dictionary are read too, and an empty one has no
    records.  One task reads an archive from end to end, so files must stay
    below 2 GB; archives are commonly cut at 1 GB.
    """
    schema = pa.schema([("archive", pa.string()), ("position", pa.int64()), *[(n, pa.string()) for n in ("record_type", "record_id", "target_uri", "refers_to", "payload_digest")],
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fault", pa.string())])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for position, record in _frames(memoryview(content.as_buffer())):
                    row = {"archive": name, "position": position} | parsed(record)
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row)
                    size += ROW_BYTES + len(row.get("payload", b""))
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORDS)
