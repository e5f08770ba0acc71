"""Test that trie-based BPE encoding and decoding match the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from orderwake.llm.bpe import (
    Tokenizer,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from orderwake.llm.bpe_trie import MergeTable, encode_words
from orderwake.llm.queries import get_tokenizer_path
from orderwake.session import create_local_dataframe
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, sort_rows

# Synthetic fragments covering normalization and pre-tokenization edge cases.
FRAGMENTS = [
    *"aaeetthnsS'.!-12 \t\n\x00\x1c\x85\xa0",
    *map(
        chr,
        (
            0x301,
            0x3A3,
            0x130,
            0xDF,
            0x212B,
            0x2003,
            0x200B,
            0x4E2D,
            0x1100,
            0x1161,
            0x1F600,
            0xBD,
        ),
    ),
    *(
        "'ll",
        "'RE",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_on_edge_cases(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    reference = tokenizers.Tokenizer.from_file(str(path))
    tokenizer = Tokenizer(json.loads(path.read_text()))
    fragments = FRAGMENTS * 40 + [
        token.removesuffix("</w>")
        for token in rng.sample(sorted(reference.get_vocab()), 3000)
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        pattern * count
        for pattern in ("a", "!", "ha")
        for count in (*range(40), 20_001)
    ]
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    for _ in ("first sight", "from memory"):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
    assert tokenizer.decode(pa.array(expected)).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_shared_prefix_is_encoded_once():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "ab", "ba", "aba", "bab"])
    }
    merges = [("a", "b"), ("b", "a"), ("a", "ba"), ("b", "ab")]
    merge_table = MergeTable(vocabulary, merges)
    calls = []
    original_last_token = merge_table.last_token
    merge_table.last_token = lambda *args, **kwargs: calls.append(
        args
    ) or original_last_token(*args, **kwargs)
    words = [
        "ab" * 500 + "".join(suffix)
        for length in range(5)
        for suffix in itertools.product("ab", repeat=length)
    ]
    reference = tokenizers.models.BPE(vocabulary, merges)
    assert encode_words(words, merge_table) == {
        word: [token.id for token in reference.tokenize(word)] for word in words
    }
    assert len(calls) < 1000 + 2 * len(words)


def test_edge_case_documents_round_trip(spark):
    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path())
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    encoded = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert rows(encode_and_decode(docs, get_tokenizer_path())) == sort_rows(expected)
    decoded = decode_documents(
        encode_documents(docs, get_tokenizer_path()), get_tokenizer_path()
    )
    assert rows(decoded) == sort_rows(row[::2] for row in expected)


def test_decode_skips_null_and_unknown_ids(spark):
    encoded = create_local_dataframe(
        spark,
        [(1, None), (2, [None, -1, 320, 10**6])],
        {"doc_id": "bigint", "ids": "array<int>"},
    )
    assert rows(decode_documents(encoded, get_tokenizer_path())) == [
        (1, ""),
        (2, "a</w>"),
    ]
