import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from matchlake.llm import queries
from matchlake.llm.token_records import (
    CorruptRecordError,
    masked_checksum,
    read_record,
    read_token_index,
    read_token_records,
    shuffled_index,
    write_token_records,
)
from matchlake.llm.tokenizing import tokenizer_file
from matchlake.session import session_options
from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    rows_match,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import data_folder

ROWS = [*edge_case_rows(), *((n * 37 % 200, random_text(n, 30)) for n in range(200))]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def folder(spark, path, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_records(
            with_clashing_columns(create_corpus_df(spark, ROWS), "content"),
            str(output_dir),
            path,
            2,
            file_bytes=2000,
        )
    return output_dir


def encode_documents(path, rows):
    tokenizer = Tokenizer.from_file(path)
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]


def test_edge_cases_round_trip(spark, path, folder):
    expected = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in encode_documents(path, ROWS)
    ]
    assert rows_match(
        read_token_records(spark, str(folder)).select("doc_id", "token_ids"), expected
    )


def test_files_and_index_are_sorted_by_doc_id_nulls_last(spark, folder):
    entries = read_token_index(spark, str(folder)).orderBy("file", "offset").collect()
    assert len({entry.file for entry in entries}) > 16
    assert [entry.doc_id for entry in entries] == sorted(
        (doc_id for doc_id, _ in ROWS), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [entry.start for entry in entries] == [
        0,
        *accumulate(entry.n_tokens for entry in entries[:-1]),
    ]


def test_shuffled_index_locates_every_record_by_offset(spark, path, folder):
    entries = shuffled_index(spark, str(folder), seed=3).collect()
    actual = []
    for entry in entries:
        with open(folder / "records" / entry.file, "rb") as file:
            doc_id, ids = read_record(file, entry.offset)
            assert file.tell() == entry.offset + entry.size
        actual.append((doc_id, ids.tolist()))
    assert sorted(actual, key=repr) == sorted(encode_documents(path, ROWS), key=repr)
    assert entries != shuffled_index(spark, str(folder), seed=4).collect()


def test_binary_layout_and_corruption_detection(spark, path, tmp_path):
    write_token_records(
        create_corpus_df(spark, [(5, "")]), str(tmp_path), path, end_id=70_000
    )
    (file,) = (tmp_path / "records").glob("part-*")
    content = file.read_bytes()
    length_prefix = struct.pack("<Q", 13)
    payload = struct.pack("<?qI", True, 5, 70_000)
    frame = b"".join(
        part + struct.pack("<I", masked_checksum(part))
        for part in (length_prefix, payload)
    )
    assert content[:9] + content[17:] == b"TOKREC01\x04" + frame + b"TOKEND01"
    assert masked_checksum(b"") == 0xA282EAD8

    # Simulate corruption: flip one bit in each byte of the frame, then write a truncated file.
    for offset in range(17, 17 + len(frame)):
        with pytest.raises(CorruptRecordError):
            read_record(
                io.BytesIO(
                    content[:offset]
                    + bytes([content[offset] ^ 1])
                    + content[offset + 1 :]
                ),
                17,
            )
    (tmp_path / "records" / "cut-short").write_bytes(content[:-8])
    with pytest.raises(PythonException, match="cut short"):
        read_token_records(spark, str(tmp_path)).collect()


def test_write_fails_if_output_exists(spark, path, folder):
    with pytest.raises(AnalysisException):
        write_token_records(create_corpus_df(spark, [(1, "a")]), str(folder), path, 2)


def test_query_matches_reference_tokenizer(spark, path):
    rows = encode_documents(
        path, sorted(read_parquet_rows("documents", "doc_id", "text", scale="sf0.001"))
    )
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert rows_match(queries.token_records(spark, data_folder("sf0.001")), expected)


def test_empty_input(spark, path, tmp_path):
    write_token_records(create_corpus_df(spark, []), str(tmp_path), path, 2)
    assert (
        read_token_records(spark, str(tmp_path)).collect()
        == read_token_index(spark, str(tmp_path)).collect()
        == []
    )
