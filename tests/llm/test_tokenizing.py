import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm.tokenizing import Encoder, tokenizer_file

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *"aB1é語😀.,!*'≠́  \u0085　 \t\n\r\x0b\x00Σ",
    "'s",
    "  ",
    "<|endoftext|>",
    "word" * 9,
    " ~",
    " a",
    " é",
]


@cache
def encoders(name):
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Encoder(definition, cache_bits=6), Tokenizer.from_str(definition)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        max_size=6,
    )
)
def test_cached_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(name)
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(
        Path(tokenizer_file(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree!"
    definition = json.dumps(definition)
    assert encode_texts(Encoder(definition, 6), [text]) == [
        Tokenizer.from_str(definition).encode(text).ids + [7]
    ]
