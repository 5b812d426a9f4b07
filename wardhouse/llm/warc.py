"""Read WARC files into one typed row per record."""

import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]{1,10})[ \t]*\r?$")
_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Deflate's maximum compression ratio is about 1000:1, so a chunk decompresses to at most 17 MB.
_INFLATE_CHUNK_BYTES = 16 << 10


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files, each under 2 GB, into one binary ``record`` per row.

    Records are delimited by their declared length, so payloads may contain arbitrary bytes. Bytes
    between records are skipped, and a record truncated by the end of the file is returned as is.

    A gzip member that fails decompression or its checksum is returned as raw bytes, 8 MB per row,
    which never parse as a complete record. Reading resumes at the next valid member.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_split_files, "record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` using built-in Spark functions.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile``,
    ``payload_digest``, ``is_whole`` (complete and not marked as truncated), and the ``status``,
    ``headers`` (``name`` and ``value``, in order) and ``payload`` of the HTTP message. Missing or
    malformed fields are null, so every input row produces one output row. Bare LF line endings are
    accepted because some servers send them.
    """
    warc_head = F.col("head")
    http_head = F.col("http_head")

    def get_field(name: str) -> Column:
        value = F.regexp_extract(warc_head, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
        return F.nullif(F.rtrim(value), F.lit(""))

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(F.make_valid_utf8(http_head), r"\r?\n[ \t]+", " ")
    lines = F.split(unfolded, r"\r\n?|\n")
    header_lines = F.filter(lines, lambda line, index: (index > 0) & line.contains(":"))
    has_declared_length = F.octet_length("block") == F.col("declared")
    is_complete = (
        warc_head.startswith("WARC/")
        & has_declared_length
        & get_field("WARC-Truncated").isNull()
    )
    utc_time = F.regexp_extract(
        get_field("WARC-Date"), r"^[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)$", 0
    )
    return (
        records.select("record", _header_block("record").alias("head"))
        .withColumn("declared", get_field("Content-Length").try_cast("int"))
        .withColumn(
            "block",
            F.substring(_message_body("record", warc_head), 1, F.col("declared")),
        )
        .withColumn("http_head", _header_block("block"))
        .select(
            F.btrim(get_field("WARC-Record-ID"), F.lit("<>")).alias("record_id"),
            F.lower(get_field("WARC-Type")).alias("warc_type"),
            F.btrim(get_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
            utc_time.try_cast("timestamp").alias("captured_at"),
            F.btrim(get_field("WARC-Profile"), F.lit("<>")).alias("profile"),
            get_field("WARC-Payload-Digest").alias("payload_digest"),
            F.coalesce(is_complete, F.lit(False)).alias("is_whole"),
            F.regexp_extract(http_head, r"^HTTP/\S+ ([0-9]{3})", 1)
            .try_cast("int")
            .alias("status"),
            F.transform(header_lines, parse_header).alias("headers"),
            _message_body("block", http_head).alias("payload"),
        )
    )


def _header_block(message_col: str) -> Column:
    """Extract the text up to the LF preceding the first blank line.

    Avoids a regex, which would alter invalid UTF-8.
    """
    text = F.col(message_col).cast("string")
    return F.least(
        *(F.substring_index(text, delimiter, 1) for delimiter in ("\n\r\n", "\n\n"))
    )


def _message_body(message_col: str, header_block: Column) -> Column:
    blank_line_pos = F.octet_length(header_block) + 2
    newline_length = F.when(
        F.substring(message_col, blank_line_pos, 1) == F.lit(b"\r"), 2
    ).otherwise(1)
    return F.substr(F.col(message_col), blank_line_pos + newline_length)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for content in (content for batch in batches for content in batch["content"]):
        for record in _iter_file_records(memoryview(content.as_buffer())):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch({"record": records})


def _iter_file_records(data: memoryview) -> Iterator[bytes]:
    if not _GZIP_MAGIC.match(data):
        yield from _records(io.BufferedReader(pa.BufferReader(data)))
        return
    while data:
        reader = _GzipMemberReader(data)
        yield from _records(io.BufferedReader(reader))
        resume_offset = _find_next_member(reader.unread)
        corrupt_data = reader.unread[:resume_offset]
        data = reader.unread[resume_offset:]
        for start in range(0, len(corrupt_data), _BATCH_BYTES):
            chunk = bytes(corrupt_data[start : start + _BATCH_BYTES])
            # Skip zero padding after a member.
            if any(chunk):
                yield chunk


def _records(stream: BinaryIO) -> Iterator[bytes]:
    record = bytearray()
    for line in iter(stream.readline, b""):
        if record or line.startswith(b"WARC/"):
            record += line
        if record and not line.strip():
            length_match = _CONTENT_LENGTH.search(bytes(record))
            end = len(record) + (int(length_match[1]) if length_match else 0)
            while chunk := stream.read1(min(end - len(record), _BATCH_BYTES)):
                record += chunk
            yield bytes(record)
            record.clear()
    if record:
        yield bytes(record)


class _GzipMemberReader(io.RawIOBase):
    """Reader for consecutive gzip members. Stops at a corrupt member, leaving it in ``unread``."""

    def __init__(self, data: memoryview):
        self.unread = data
        self._parts = filter(None, self._inflate())
        self._part = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._part or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._part = chunk[:size], chunk[size:]
        return size

    def _inflate(self) -> Iterator[bytearray]:
        """Yield decompressed chunks.

        Each member's last 8 MB are buffered until its checksum is verified, so a corrupt record
        remains incomplete.
        """
        while remaining := self.unread:
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            buffer = bytearray()
            while remaining and not decompressor.eof:
                if len(buffer) > 2 * _BATCH_BYTES:
                    yield buffer[:-_BATCH_BYTES]
                    del buffer[:-_BATCH_BYTES]
                chunk = remaining[:_INFLATE_CHUNK_BYTES]
                try:
                    buffer += decompressor.decompress(chunk)
                except zlib.error:
                    return
                remaining = remaining[len(chunk) - len(decompressor.unused_data) :]
            if not decompressor.eof and _find_next_member(self.unread) < len(
                self.unread
            ):
                return
            self.unread = remaining
            yield buffer


def _find_next_member(data: memoryview) -> int:
    """Return the offset of the next gzip member that starts with a WARC record.

    The search skips the first byte and returns ``len(data)`` if there is no match.
    """
    for match in _GZIP_MAGIC.finditer(data, 1):
        first_chunk = data[match.start() : match.start() + _INFLATE_CHUNK_BYTES]
        try:
            if zlib.decompressobj(_GZIP_WBITS).decompress(first_chunk, 5) == b"WARC/":
                return match.start()
        except zlib.error:
            continue
    return len(data)
