"""Split plain or gzipped WARC files into raw records, recovering from corrupt data."""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

RECORD_END = b"\r\n\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_RECORD_START_PATTERN = re.compile(rb"WARC/\d\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length[ \t]*:\s*(\d{1,12})[ \t]*\r?\n", re.IGNORECASE
)
_GZIP_MAGIC = b"\x1f\x8b\x08"

# Line separator for reading large archives as text. The chunks are rejoined, so a payload may safely contain it.
_CHUNK_DELIMITER = "\nWARC/"

_DECOMPRESS_CHUNK_BYTES = 1 << 16
_RECORDS_PER_BATCH = 64
_SCHEMA = "file string, number long, record binary"


def read_warc(
    spark: SparkSession, path: str, stream_above: int = 64 << 20
) -> DataFrame:
    """Read WARC files into one ``file, number, record`` row per raw record. A null record marks a corrupt section.

    Reading resumes at the next complete record or, in a gzipped archive, the next intact member. Archives larger
    than ``stream_above`` bytes are streamed instead of loaded into memory. Spark decompresses those whose names end
    in ``.gz`` and fails if the gzip stream itself is corrupt; raise the threshold to recover such a file.
    """
    file_size = col("_metadata.file_size")
    file_path = col("_metadata.file_path")
    small_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(file_size <= stream_above)
        .select(file_path, "content")
    )

    block_start = col("_metadata.file_block_start")
    row_order = monotonically_increasing_id()
    chunks_df = spark.read.text(path, lineSep=_CHUNK_DELIMITER).filter(
        file_size > stream_above
    )
    chunk = col("value").cast("binary").alias("content")
    # Spark splits uncompressed files across tasks, so reassemble their chunks with a sort, which can spill to disk.
    plain_df = chunks_df.filter(~file_path.endswith(".gz")).select(
        file_path, chunk, block_start.alias("block"), row_order.alias("order")
    )
    plain_df = (
        plain_df.repartition("file_path")
        .sortWithinPartitions("file_path", "block", "order")
        .drop("block", "order")
    )
    large_df = (
        chunks_df.filter(file_path.endswith(".gz"))
        .select(file_path, chunk)
        .union(plain_df)
    )

    def split_small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, content in _iter_rows(batches):
            yield from _to_record_batches(
                file,
                (
                    _decompress_gzip_members(content)
                    if content.startswith(_GZIP_MAGIC)
                    else [content]
                ),
            )

    def split_large(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, rows in groupby(_iter_rows(batches), itemgetter(0)):
            yield from _to_record_batches(
                file,
                (
                    _CHUNK_DELIMITER.encode() * (i > 0) + row[1]
                    for i, row in enumerate(rows)
                ),
            )

    return small_df.mapInArrow(split_small, _SCHEMA).union(
        large_df.mapInArrow(split_large, _SCHEMA)
    )


def split_records(chunks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Yield the records in a byte stream, and one None for each section that contains no complete record."""
    chunks, buffer, is_corrupt = iter(chunks), bytearray(), False

    def read_next_chunk() -> bool:
        chunk = next(chunks, None)
        buffer.extend(chunk or b"")
        return chunk is not None

    def read_record_length() -> int | None:
        while not (header_end := BLANK_LINE.search(buffer)):
            if not read_next_chunk():
                return None
        content_length = _CONTENT_LENGTH_PATTERN.search(buffer, 0, header_end.end())
        if not content_length or _RECORD_START_PATTERN.search(
            buffer, 1, header_end.end()
        ):
            return None
        end = header_end.end() + int(content_length[1])
        while len(buffer) < end + len(RECORD_END):
            if not read_next_chunk():
                return end if len(buffer) >= end and not buffer[end:].strip() else None
        return end if BLANK_LINE.match(buffer, end) else None

    while True:
        start_match = _RECORD_START_PATTERN.search(buffer)
        # If no record start is found, keep the trailing bytes in case the marker spans two chunks.
        skip_bytes = start_match.start() if start_match else max(len(buffer) - 16, 0)
        is_corrupt |= bool(buffer[:skip_bytes].strip())
        del buffer[:skip_bytes]
        if not start_match:
            if not read_next_chunk():
                break
        elif length := read_record_length():
            yield from [None] * is_corrupt + [bytes(buffer[:length]) + RECORD_END]
            is_corrupt = False
            del buffer[:length]
        else:
            del buffer[:1]
    yield from [None] * (is_corrupt or bool(buffer.strip()))


def _decompress_gzip_members(content: bytes) -> Iterator[bytes]:
    """Decompress gzip members in chunks. After a corrupt member, yield a NUL byte, which no valid record ends with."""
    start = 0
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        position = start
        try:
            while not decompressor.eof and position < len(content):
                compressed = content[position : position + _DECOMPRESS_CHUNK_BYTES]
                yield decompressor.decompress(compressed)
                position += len(compressed) - len(decompressor.unused_data)
            is_intact = decompressor.eof
        except zlib.error:
            is_intact = False
        if not is_intact:
            yield b"\0"
        start = position if is_intact else content.find(_GZIP_MAGIC, start + 1)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    return (
        (file.as_py(), content.as_py())
        for batch in batches
        for file, content in zip(*batch.columns)
    )


def _to_record_batches(file: str, chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batched(enumerate(split_records(chunks)), _RECORDS_PER_BATCH):
        numbers, records = zip(*batch)
        yield pa.record_batch(
            {
                "file": [file] * len(batch),
                "number": numbers,
                "record": pa.array(records, pa.binary()),
            }
        )
