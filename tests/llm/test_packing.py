import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchlake.llm import queries
from matchlake.llm.packing import pack_documents, chunk_lengths
from matchlake.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import data_folder


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


def token_ids_by_document(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids_by_doc = defaultdict(list)
    for doc_id, text in rows:
        ids_by_doc[doc_id].append(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        )
    return ids_by_doc


def test_packs_each_token_exactly_once_with_edge_cases(spark, path):
    rows = [*edge_case_rows(), *((n, random_text(n, n % 90)) for n in range(400))]
    packed = pack_documents(
        with_clashing_columns(create_corpus_df(spark, rows), "pieces"),
        path,
        1,
        256,
        n_classes=8,
        pad_id=9,
    )
    assert "Exchange" not in get_executed_plan(packed)
    sequences = packed.collect()
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == n_tokens
            n_tokens += chunk.length
            tokens_by_doc[chunk.doc_id] += [
                (chunk.doc_tokens, *indexed_token)
                for indexed_token in enumerate(
                    ids[chunk.offset : n_tokens], chunk.start
                )
            ]
        assert n_tokens == sequence.n_tokens
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (256 - n_tokens)
        )
        if size_class := sequence.size_class:
            assert [256 // chunk.length for chunk in sequence.pieces] == [
                size_class
            ] * size_class
            assert n_tokens > 256 - 256 // 8
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert {1, 2, 3, None} <= {sequence.size_class for sequence in sequences}
    for doc_id, encoded_texts in token_ids_by_document(path, rows).items():
        assert sorted(tokens_by_doc.pop(doc_id)) == sorted(
            (len(ids), *indexed_token)
            for ids in encoded_texts
            for indexed_token in enumerate(ids)
        )
    assert not tokens_by_doc


@pytest.mark.parametrize("capacity", [1, 7, 100, 2048])
def test_chunk_lengths_sum_to_total_and_fit_size_class(capacity):
    for length in range(2 * capacity + 2):
        chunk_sizes = list(chunk_lengths(length, capacity, 32))
        assert sum(chunk_sizes) == length
        assert all(
            0 < size <= capacity and capacity % size < capacity / 32
            for size in chunk_sizes
        )


def test_query_has_correct_checksums_and_low_padding(spark, path):
    ids_by_doc = token_ids_by_document(
        path, read_parquet_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    chunks = queries.harmonic_packing(spark, data_folder("sf0.001")).collect()
    for chunk in chunks:
        (ids,) = ids_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(ids)
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
    n_tokens = sum(chunk.length for chunk in chunks)
    assert n_tokens == sum(len(ids) for (ids,) in ids_by_doc.values())
    assert n_tokens > 0.98 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_empty_input(spark, path):
    assert pack_documents(create_corpus_df(spark, []), path, 1).collect() == []
