import hashlib
import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridshift.llm import bpe
from gridshift.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_rows,
)

EDGE_CASE_TEXTS = [
    "It's WE'RE don't ''ll 3.14  \t\r\n x\u00a0y\u2003z\x1c\x1f\x85\u180e\u200b\ufeff ",
    "a<|endoftext|>b  <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ e\u0301 \u0301 \u212b 한국어 \u1112\u1161\u11ab ½ ² ٣",
    "日本語のテキスト" * 40
    + " 🙂👩\u200d👩\u200d👧 \x00 \U0010ffff \U00011935\U00011930 a\u1dfa\u0323",
    "a" * 5001 + " " + "ha" * 700 + " " + "!?" * 300,
    "".join(random.Random(1).choices("etaoinshr", k=30_000)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_file(request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def assert_matches_reference_tokenizer(texts, vocabulary, reference):
    ids = bpe.Encoder(vocabulary)(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = [
        reference.decode(tokens, skip_special_tokens=False) for tokens in expected
    ]
    assert vocabulary.speller(ids).to_pylist() == decoded


def test_edge_case_texts_match_reference_tokenizer(vocabulary, library):
    assert_matches_reference_tokenizer(EDGE_CASE_TEXTS, vocabulary, library)


@settings(max_examples=200)
@given(texts=st.lists(st.text(), max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, library, texts):
    assert_matches_reference_tokenizer(texts, vocabulary, library)


def test_basic_multilingual_plane_matches_reference_tokenizer(vocabulary, library):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    texts = [
        " ".join(f"a{c}\u0301{c}" for c in characters[i : i + 4])
        for i in range(0, 63488, 4)
    ]
    assert_matches_reference_tokenizer(texts, vocabulary, library)


def test_no_token_spans_a_forced_boundary(vocabulary, library):
    char_to_byte = {
        library.id_to_token(i): byte for byte, i in enumerate(vocabulary.byte_ids)
    }
    for token in library.get_vocab().keys() - vocabulary.special_ids.keys():
        token_bytes = np.array(
            [char_to_byte[char] for char in token.removesuffix("</w>")]
        )
        assert not bpe.find_forced_boundaries(token_bytes, vocabulary)[:-1].any()
    assert (
        bpe.find_forced_boundaries(
            np.frombuffer(EDGE_CASE_TEXTS[3].encode(), np.uint8), vocabulary
        ).mean()
        > 0.1
    )


def test_cache_eviction_does_not_change_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1)
    encoder = bpe.Encoder(vocabulary)
    texts = pa.array(EDGE_CASE_TEXTS[:3])
    assert encoder(texts) == encoder(texts)


def test_encode_and_decode_handles_edge_case_rows(spark, vocabulary, library):
    rows = collect_rows(
        bpe.encode_and_decode(make_edge_case_documents(spark), vocabulary)
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert_extra_columns_preserved(rows)
    assert collect_rows(bpe.encode_and_decode(documents(spark, []), vocabulary)) == []


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded_df = bpe.encode(documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary)
    assert [
        row["decoded"] for row in collect_rows(bpe.decode(encoded_df, vocabulary))
    ] == EDGE_CASE_TEXTS
    malformed_ids = pa.array([[64, None, -1, 10**9, 65], None], pa.list_(pa.int32()))
    assert vocabulary.speller(malformed_ids).to_pylist() == ["ab", ""]


def test_rejects_unsupported_tokenizer_setting(path, tmp_path):
    modified_path = tmp_path / "tokenizer.json"
    modified_path.write_text(
        json.dumps(json.loads(path.read_text()) | {"normalizer": {"type": "Nmt"}})
    )
    with pytest.raises(ValueError, match="unsupported"):
        Vocabulary(modified_path)
