import re
from itertools import pairwise

import pyarrow as pa

from matchlake.llm.arrays import to_text_buffer
from matchlake.llm.chunk_dedup import GEAR_TABLE, ChunkingConfig, remove_repeated_chunks
from tests.llm.support import (
    assert_clashing_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    random_text,
    rows_match,
    read_parquet_rows,
    with_clashing_columns,
)


def reference_chunks(text):
    """Split text into content-defined chunks using a byte-by-byte Gear rolling hash."""
    data = text.encode()
    gear = GEAR_TABLE.tolist()
    rolling_hash = 0
    boundaries = [0]
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        if end - boundaries[-1] > 256:
            boundaries.append(
                max(
                    offset
                    for offset in range(end - 4, end)
                    if data[offset] & 0xC0 != 0x80
                )
            )
        if (
            end == len(data)
            or rolling_hash < 2**16 // 12
            and end - boundaries[-1] >= 16
            and data[end] & 0xC0 != 0x80
        ):
            boundaries.append(end)
    return [data[start:end] for start, end in pairwise(boundaries)]


def brute_force_chunk_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        mask = ""
        for chunk in reference_chunks(text):
            mask += "xo"[chunk not in seen] * len(chunk)
            seen.add(chunk)
        mask = re.sub("x{128,}", lambda match: "-" * len(match[0]), mask)
        yield doc_id, bytes(
            byte for byte, flag in zip(text.encode(), mask) if flag != "-"
        ).decode()


def test_chunk_boundaries_match_reference_rolling_hash():
    texts = [
        "",
        "short",
        random_text(1, 500),
        "語" * 400,
        "",
        "a" * 1000,
        random_text(2, 3),
    ]
    buffer = to_text_buffer(pa.array(texts))
    actual = [
        buffer.data[start:end].tobytes()
        for start, end in pairwise(ChunkingConfig().edges(buffer))
    ]
    assert actual == [chunk for text in texts for chunk in reference_chunks(text)]


def test_insertion_changes_only_nearby_chunks():
    text = random_text(3, 2000)
    assert (
        len(
            set(reference_chunks(text))
            - set(reference_chunks(f"{text[:700]}?{text[700:]}"))
        )
        <= 4
    )


def test_sample_documents_match_brute_force(spark):
    rows = read_parquet_rows("documents", "doc_id", "text", scale="sf0.001")
    result = remove_repeated_chunks(create_corpus_df(spark, rows).repartition(5))
    assert rows_match(result.select("doc_id", "text"), brute_force_chunk_dedup(rows))


def test_detects_shifted_duplicates_without_flagging_clean_documents(spark):
    duplicate_rows = [
        (
            n,
            f"{random_text(n, 20 + n % 17)} {random_text(5000 + n % 100, 51)} {random_text(3000 + n, 30)}",
        )
        for n in range(200)
    ]
    clean_rows = [
        (n, f"{random_text(n, 100)}\nAll rights reserved, and so on, and so forth.")
        for n in range(200, 300)
    ]
    result = remove_repeated_chunks(
        create_corpus_df(spark, duplicate_rows + clean_rows).repartition(3)
    )
    actual = result.selectExpr(
        "doc_id", "size(shared_spans) > 0", "size(removed_spans) > 0"
    )
    assert rows_match(actual, [(n, n < 200, 100 <= n < 200) for n in range(300)])


def test_edge_cases_keep_first_occurrence(spark):
    rows = [*edge_case_rows(), (None, random_text(7, 60)), (8, random_text(7, 60))]
    result = remove_repeated_chunks(
        with_clashing_columns(
            create_corpus_df(spark, rows), "shared_spans", "later"
        ).repartition(4)
    )
    assert rows_match(
        result.select("doc_id", "text"), [*edge_case_rows(), (None, ""), rows[-1]]
    )
    assert_clashing_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_chunks(create_corpus_df(spark, [])).collect() == []
