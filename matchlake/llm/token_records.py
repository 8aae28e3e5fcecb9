"""Store tokenized documents as length-delimited binary records, with a separate index of their offsets.

    file   = header, record..., trailer
    header = "TOKREC01", bytes per id (u8), file sequence number (u64)
    record = payload length (u64), checksum of that length (u32), payload, checksum of the payload (u32)
    payload = document id presence flag (u8), document id (i64), token ids (u16 if all fit, else u32)

All numbers are little-endian. Checksums are masked CRC-32 (rotated and offset) so that data with embedded checksums
does not pass validation by accident. The length has its own checksum, so a reader never trusts a corrupt length.

Files are read and written through Spark's built-in file sources, so any file system available to the session works
and a failed task leaves no partial output. Each file is one row of the text sink, whose line separator is the trailer.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.llm.arrays import slices
from matchlake.llm.tokenizing import broadcast_encoder
from matchlake.scratch import materialize, scratch_scope
from matchlake.session import session_options

_MAGIC, _TRAILER = b"TOKREC01", b"TOKEND01"
_HEADER = "<8sBQ"
_LENGTH = "<Q"
_CHECKSUM = "<I"
_DOCUMENT = "<?q"

# Offset added to the rotated checksum, as in the TFRecord and LevelDB formats.
_MASK_DELTA = 0xA282EAD8

_INDEX_ENTRY_SCHEMA = "file string, offset bigint, size bigint, doc_id bigint, n_tokens bigint, place bigint, tokens_before bigint"

# Batch size in bytes for texts and records. Bounds a task's memory use, excluding the file itself.
_BATCH_BYTES = 1 << 18


class CorruptRecordError(ValueError):
    """Raised when a token record file is corrupt or truncated."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 32 << 20,
) -> None:
    """Write one record per row to `<folder>/records`, in ascending order of `doc_id`, then write `<folder>/index`.

    A record holds the token ids of the whole text followed by `end_id`; a null or empty text produces only `end_id`.
    A file is closed once it reaches `file_bytes`, and records are never split across files. Null ids sort last, ties
    are broken by a hash of the text, and duplicate rows are all written. Empty input produces an empty index. Fails
    if the output already exists.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_seq = TaskContext.get().partitionId() << 32
        content = bytearray()
        for batch in slices(batches, _BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            ids = ids.astype(
                "<u2" if max(get_encoder().largest_id, end_id) < 1 << 16 else "<u4"
            )
            for doc_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                content = content or bytearray(
                    struct.pack(_HEADER, _MAGIC, ids.itemsize, file_seq)
                )
                payload = (
                    struct.pack(_DOCUMENT, doc_id is not None, doc_id or 0)
                    + ids[start:stop].tobytes()
                )
                content += _with_checksum(
                    struct.pack(_LENGTH, len(payload))
                ) + _with_checksum(payload)
                if len(content) >= file_bytes:
                    yield pa.record_batch({"content": [content]})
                    file_seq, content = file_seq + 1, bytearray()
        if content:
            yield pa.record_batch({"content": [content]})

    sort_keys = (F.asc_nulls_last("doc_id"), F.asc("tie"))
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS tie", "string(text) AS text"
    )
    files = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(serialize, "content binary")
    )
    writer = files.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    with session_options(
        docs.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _BATCH_BYTES)},
    ):
        writer.text(f"{folder}/records", compression="none", lineSep=_TRAILER.decode())
    _write_index(docs.sparkSession, folder)


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `file`, `offset`, `doc_id`, `n_tokens` and `token_ids` (little-endian unsigned 32-bit).

    All checksums are verified, and a mismatch fails the job.
    """
    return _scan(spark, folder, with_ids=True).drop("size", "place", "tokens_before")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: `file`, byte `offset` and `size`, `doc_id`, `n_tokens` and `start` (global token offset)."""
    return spark.read.parquet(f"{folder}/index")


def shuffled_index(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the index in a pseudorandom order determined by `seed`, for one epoch of reads with `read_record`."""
    return read_token_index(spark, folder).orderBy(
        F.xxhash64(F.lit(seed), "start"), "start"
    )


def read_record(file: BinaryIO, offset: int) -> tuple[int | None, np.ndarray]:
    """Read the document id and token ids of the record at `offset`, a byte offset taken from the index."""
    id_dtype, _ = _read_header(file)
    file.seek(offset)
    return _read_next_record(file, id_dtype)


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of `data`, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def _with_checksum(data: bytes) -> bytes:
    return data + struct.pack(_CHECKSUM, masked_checksum(data))


def _read_and_verify(file: BinaryIO, size: int) -> bytes:
    offset, data = file.tell(), file.read(size)
    if file.read(struct.calcsize(_CHECKSUM)) != struct.pack(
        _CHECKSUM, masked_checksum(data)
    ):
        raise CorruptRecordError(
            f"The checksum of the {size} bytes at offset {offset} does not match."
        )
    return data


def _read_header(file: BinaryIO) -> tuple[str, int]:
    file.seek(0)
    size = struct.calcsize(_HEADER)
    magic, id_bytes, file_seq = struct.unpack(_HEADER, file.read(size).ljust(size))
    if magic != _MAGIC or id_bytes not in (2, 4):
        raise CorruptRecordError("This is no file of token records.")
    return f"<u{id_bytes}", file_seq


def _read_next_record(file: BinaryIO, id_dtype: str) -> tuple[int | None, np.ndarray]:
    (length,) = struct.unpack(_LENGTH, _read_and_verify(file, struct.calcsize(_LENGTH)))
    payload = _read_and_verify(file, length)
    has_id, doc_id = struct.unpack_from(_DOCUMENT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, id_dtype, offset=struct.calcsize(_DOCUMENT)
    )


def _entries(file_name: str, content: pa.Buffer, with_ids: bool) -> Iterator[tuple]:
    if content[-len(_TRAILER) :].to_pybytes() != _TRAILER:
        raise CorruptRecordError(f"{file_name} is cut short.")
    file, tokens_before = pa.BufferReader(content), 0
    id_dtype, file_seq = _read_header(file)
    while (offset := file.tell()) < len(content) - len(_TRAILER):
        doc_id, ids = _read_next_record(file, id_dtype)
        entry = (
            file_name,
            offset,
            file.tell() - offset,
            doc_id,
            len(ids),
            file_seq,
            tokens_before,
        )
        yield (*entry, ids.astype("<u4").tobytes()) if with_ids else entry
        tokens_before += len(ids)


def _scan(spark: SparkSession, folder: str, with_ids: bool) -> DataFrame:
    schema = StructType.fromDDL(
        f"{_INDEX_ENTRY_SCHEMA}, token_ids binary" if with_ids else _INDEX_ENTRY_SCHEMA
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                entries = _entries(file_name.as_py(), content.as_buffer(), with_ids)
                for _, batch_entries in groupby(
                    entries, key=lambda entry: entry[1] // _BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(list(batch_entries), row_type)
                    )

    files = spark.read.format("binaryFile").load(f"{folder}/records")
    return files.select("_metadata.file_name", "content").mapInArrow(parse, schema)


def _write_index(spark: SparkSession, folder: str) -> None:
    """Build the index by reading back the stored files, which also verifies every checksum."""
    with scratch_scope(spark):
        entries = materialize(_scan(spark, folder, with_ids=False))
        file_totals = entries.groupBy("place").agg(F.sum("n_tokens").alias("tokens"))
        # An unpartitioned window is safe here: two numbers per file is less than Spark's file listing for the scan.
        file_token_offset = F.sum("tokens").over(Window.orderBy("place")) - F.col(
            "tokens"
        )
        joined = entries.join(
            file_totals.select("place", file_token_offset.alias("earlier")), "place"
        )
        index = joined.selectExpr(
            "file",
            "offset",
            "size",
            "doc_id",
            "n_tokens",
            "earlier + tokens_before AS start",
        )
        index.write.parquet(f"{folder}/index")
