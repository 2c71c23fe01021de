"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, which allows random access by offset. Payloads are
deduplicated: duplicate captures become ``revisit`` records that refer to the ``response``. Tasks
write uniquely named files and Spark then commits a manifest, so orphan files from failed tasks are
never read. PyArrow must be able to open the folder on every executor: use a shared mount, HDFS, S3
or GCS.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfit.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from tallyfit.llm.frames import column, ship_package, clean_text_column
from tallyfit.operators.lookup import join_lookup
from tallyfit.sources.file_system import FileSystem

MANIFEST_SCHEMA = "file string, records long, bytes long"
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = 16 + zlib.MAX_WBITS
END_OF_HEADERS = b"\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 2**28,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
) -> None:
    """Write one WARC record per row to a new ``folder``, with the UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ID becomes the response and the rest become revisits. Rows that tie for that ID or have a null
    ID are also written as responses.

    Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, and a missing
    timestamp defaults to the Unix epoch. URLs are percent-encoded where required. Other columns
    are ignored, and an empty DataFrame produces no archives.
    """
    spark = pages_df.sparkSession
    folder = FileSystem(spark, folder).absolute(folder)
    epoch_seconds = (
        F.unix_seconds(column(time_column).cast("timestamp"))
        if time_column
        else F.lit(0)
    )
    utc_time = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = F.concat(
        F.replace(utc_time.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
    captures_df = pages_df.select(
        column(id_column).cast("long").alias("page_id"),
        clean_text_column(url_column).alias("url"),
        F.coalesce(date, F.lit(UNKNOWN_DATE)).alias("date"),
        clean_text_column(html_column).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    originals_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["payload"])
        )
        records = (
            _build_capture_record(row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            count = 0
            fs, root = _resolve_filesystem(folder)
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}", None, CHUNK_BYTES) as out:
                size = out.write(_build_warcinfo_record(file_name))
                for record in chain([first_record], records):
                    size, count = size + out.write(record), count + 1
                    if size >= max_file_bytes:
                        break
            yield pa.record_batch(
                {"file": [file_name], "records": [count], "bytes": [size]}
            )

    ship_package(spark)
    manifest_df = join_lookup(captures_df, originals_df, ["content"]).mapInArrow(
        write_files, MANIFEST_SCHEMA
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives in ``folder`` as one row per capture, using ``RECORD_SCHEMA``.

    Each archive is streamed by one task, and every response is verified against its digest. A
    corrupt or truncated archive fails the job. ``payload`` is null for revisits, and for all rows
    when ``payloads`` is False.
    """
    folder = FileSystem(spark, folder).absolute(folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, root = _resolve_filesystem(folder)
            rows, buffered_bytes, count = [], 0, 0
            with fs.open_input_stream(
                f"{root}/{entry['file']}", None, CHUNK_BYTES
            ) as stream:
                for offset, length, record in _members(stream):
                    if row := _parse_record(record):
                        location = {
                            "file": entry["file"],
                            "offset": offset,
                            "length": length,
                        }
                        rows.append(
                            row | location | ({} if payloads else {"payload": None})
                        )
                        buffered_bytes, count = buffered_bytes + len(record), count + 1
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            if count != entry["records"]:
                raise ValueError(
                    f"{entry['file']} holds {count} of {entry['records']} records"
                )
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    ship_package(spark)
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return partitioned_df.mapInArrow(read_files, from_arrow_schema(RECORD_SCHEMA))


def read_record(folder: str, file: str, offset: int, length: int) -> dict:
    """Read one capture at the location given by ``read_archives`` or the capture index."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_file(f"{root}/{file}") as archive:
        return _parse_record(
            zlib.decompress(archive.read_at(length, offset), GZIP_WBITS)
        )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder.removeprefix("file:"))


def _build_capture_record(row: dict) -> bytes:
    payload = row["payload"]
    original = row["original"]
    is_revisit = original and row["page_id"] not in (None, original["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            row["page_id"], row["url"], row["date"], row["content"]
        ),
        "WARC-Date": row["date"],
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(*original.values(), row["content"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _encode_record(
        headers,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else payload),
    )


def _build_warcinfo_record(file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": UNKNOWN_DATE,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        headers, b"software: tallyfit\r\nformat: WARC File Format 1.1\r\n"
    )


def _encode_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _encode_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    compressor = zlib.compressobj(wbits=GZIP_WBITS)
    return (
        compressor.compress(header_bytes + block + END_OF_HEADERS) + compressor.flush()
    )


def _encode_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + END_OF_HEADERS


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation) or UNKNOWN_URL


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(2**15):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(2**15)):
                raise ValueError(f"The archive ends within the record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for other record types."""
    headers, body = _split_headers(record)
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(END_OF_HEADERS)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
