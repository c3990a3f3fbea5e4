"""WARC archives in Zstandard: a writer for page tables and a validating reader.

An archive starts with a skippable frame that holds the compression dictionary;
then each record is a frame of its own. Spark writes the files with its text
writer, whose line separator is an empty skippable frame, so archives are
committed like any other table and can go to any store that Spark writes to.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.llm.columns import text_partitions

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode()
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"
_FED = 1 << 14
#: Bytes of pages that an archive holds on average, at most.
ARCHIVE_BYTES = 256 << 20

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@F.arrow_udf(StringType())
def _digests(payloads: pa.Array) -> pa.Array:
    return pa.array([payload_digest((x.as_py() or "").encode()) for x in payloads], pa.string())


def train_record_dictionary(pages: DataFrame, html: str = "html", samples: int = 500, size: int = 32 << 10) -> bytes:
    """A dictionary from at most `samples` pages, 16 KB of each; empty when they hold too little text."""
    # Pages are chosen by hash alone; only the chosen ones' texts reach the driver.
    hashed = pages.where(F.length(html) > 0).select(F.xxhash64(html).alias("at"), F.left(html, F.lit(16384)).alias("text"))
    chosen = hashed.select("at").distinct().orderBy("at").limit(samples)
    rows = hashed.join(F.broadcast(chosen), "at", "left_semi").groupBy("at").agg(F.min("text").alias("text")).orderBy("at").collect()
    try:
        return zstandard.train_dictionary(size, [r.text.encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, date: str, smallest_revisit: int = 0) -> None:
    """Writes a record for each row of `pages` (`page_id`, `url`, `html`) to new archives below `path`.

    The payload is the page in UTF-8, empty for null. Of pages with equal payloads
    of at least `smallest_revisit` bytes, those with the largest `page_id` are
    responses and the others revisit it; smaller ones are all responses. Repeated
    rows with the largest id are all responses, and so are equal payloads that
    have no id. `date` is the capture time for all records, such as
    2024-01-31T12:00:00Z. Other columns are not stored.
    """
    dictionary = train_record_dictionary(pages)
    archives = text_partitions(pages.sparkSession, pages, "html", ARCHIVE_BYTES)
    rows = pages.select("page_id", "url", "html", _digests("html").alias("digest")).repartition(archives, "digest")
    newest = rows.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= smallest_revisit).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("newest")).where("n > 1").drop("n")
    refers = F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest"))
    records = rows.join(newest, "digest", "left").withColumn("refers_to", refers)
    records = records.select("page_id", "url", "digest", "refers_to", F.octet_length("html").alias("size"), F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"))
    frames = records.mapInArrow(partial(_frames, dictionary=dictionary, date=date), "frame binary")
    # One file per task, whatever the session says: only its first frame holds the dictionary.
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def _frames(batches: Iterator[pa.RecordBatch], dictionary: bytes, date: str) -> Iterator[pa.RecordBatch]:
    first = [struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary]
    compress = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None).compress
    for batch in batches:
        # Row by row, so that no more than one page is held twice.
        frames = first + [compress(_record(date=date, **dict(zip(batch.schema.names, row, strict=True)))) for row in zip(*batch.columns, strict=True)]
        first = []
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def _record(page_id: pa.Scalar, url: pa.Scalar, digest: pa.Scalar, refers_to: pa.Scalar, size: pa.Scalar, html: pa.Scalar, date: str) -> bytes:
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    revisit = refers_to.as_py() is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size.as_py() or 0}\r\n\r\n".encode()
    block = http + (html.as_py() or "").encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id.as_py()),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url.as_py() or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest.as_py()}",
    }
    if revisit:
        headers |= {"WARC-Refers-To": name(refers_to.as_py()), "WARC-Profile": _PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + _END


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives below `path`.

    `payload_bytes` is the full payload's size, for revisits as their HTTP header
    gives it; `payload` is null for them. A record whose version line, headers,
    lengths or payload digest don't hold has an `error`; after a broken frame the
    rest of that archive can't be read, which is an error row as well. Each archive
    is held by one task, so archives should stay well below an executor's memory;
    `write_archives` sees to that. The payload of an HTTP record is its body, that
    of any other record the whole block.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_records, RECORD_SCHEMA)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
    for batch in batches:
        for content in batch.column(0):
            rows, held = [], 0
            for record in read_frames(memoryview(content.as_buffer())):
                rows.append(parse_record(record) if isinstance(record, bytes) else {"error": str(record)})
                held += len(record) if isinstance(record, bytes) else 0
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, kind)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)


def read_frames(data: memoryview) -> Iterator[bytes | Exception]:
    """The content of each frame, decoded with the dictionary of the leading skippable frame; last the error that ended it."""
    at, zstd = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8]) if len(data) - at >= 8 else (0, 0)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(data):
                yield ValueError("truncated skippable frame")
                return
            if magic == _DICTIONARY_MAGIC and at == 0 and size:
                raw = bytes(data[8:8 + size])
                if raw[:4] == zstandard.FRAME_HEADER:
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        frame, parts = zstd.decompressobj(), []
        try:
            while not frame.eof and at < len(data):
                fed = data[at:at + _FED]
                parts.append(frame.decompress(fed))
                at += len(fed) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield error
            return
        yield b"".join(parts) if frame.eof else ValueError("truncated frame")


def parse_record(record: bytes) -> dict:
    """The fields of one record; `error` says what doesn't hold."""
    head, found, rest = record.partition(_END)
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"), "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to")}
    length = headers.get("content-length", "")
    missing = [x for x in ("warc-record-id", "warc-type", "warc-date", "content-length") if x not in headers]
    if not version.startswith("WARC/1.") or not found:
        return out | {"error": "no WARC record"}
    if missing:
        return out | {"error": f"missing header: {missing[0]}"}
    if not length.isdecimal() or len(rest) != int(length) + len(_END) or not rest.endswith(_END):
        return out | {"error": f"content-length is {length}, the block has {max(0, len(rest) - len(_END))} bytes"}
    block = rest[:-len(_END)]
    http, _, payload = block.partition(_END) if headers.get("content-type", "").lower().startswith("application/http") else (b"", b"", block)
    sizes = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if out["record_type"] == "revisit":
        return out | {"payload_digest": digest, "payload_bytes": int(sizes[0]) if sizes and sizes[0].isdigit() else None}
    if digest and digest != payload_digest(payload):
        return out | {"error": "the payload doesn't match its digest"}
    return out | {"payload_digest": payload_digest(payload), "payload_bytes": len(payload), "payload": payload}
