"""BPE encoding and decoding for a tokenizer stored in the ``tokenizers`` JSON format.

Each task deduplicates the words in a slice of texts, encodes them in a single trie traversal, and maps the ids
back to the texts with array operations. There is no shuffle, so frequent words or texts cannot cause skew.
"""

from __future__ import annotations

import itertools
import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.bpe_trie import MergeTable, encode_words
from orderwake.llm.bpe_words import WordSplitter
from orderwake.llm.tasks import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    map_texts,
    slice_by_weight,
)
from orderwake.llm.words import RaggedArray, counts_to_offsets

# Limits for the per-task cache of encoded text pieces, which is reused across slices.
MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_LENGTH = 32


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each ``(doc_id, text)`` row as ``doc_id, ids``, including duplicate rows and rows with a null id.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty text yields no ids.
    """
    tokenizer = _load_tokenizer(tokenizer_path)
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
        ["doc_id"],
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``doc_id, decoded``. Skips null and unknown ids but keeps special tokens."""
    tokenizer = _load_tokenizer(tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_weight(
                batch, batch["ids"].value_lengths().to_numpy(), SLICE_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": tokenizer.decode(chunk["ids"]),
                    }
                )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, decoded string",
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one pass, returning ``doc_id, ids, decoded``."""
    tokenizer = _load_tokenizer(tokenizer_path)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return map_texts(
        select_id_and_text(docs),
        round_trip,
        "ids array<int>, decoded string",
        ["doc_id"],
    )


def _load_tokenizer(tokenizer_path: str) -> Tokenizer:
    """Load the tokenizer. Only the driver reads the file; each task gets a copy sized by the vocabulary alone."""
    return Tokenizer(json.loads(Path(tokenizer_path).read_text(encoding="utf-8")))


class Tokenizer:
    """Encodes and decodes arrays of texts."""

    def __init__(self, config: dict):
        model = config["model"]
        added = config.get("added_tokens") or []
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        has_flags = any(
            tok.get(flag)
            for tok in added
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if (
            model["type"] != "BPE"
            or any(model.get(option) for option in unsupported_options)
            or has_flags
        ):
            raise ValueError(
                "only plain BPE, with added tokens that match literally, is supported"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._table = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special = {token["content"]: token["id"] for token in added}
        id_to_text = {
            token_id: text
            for text, token_id in (model["vocab"] | self._special).items()
        }
        self._texts = pa.array(
            [id_to_text.get(token_id) for token_id in range(max(id_to_text) + 2)]
        )
        overrides = {
            "added_tokens": [],
            "post_processor": None,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(config | overrides))
        self._splitter = WordSplitter(pipeline, self._special)
        self._decoder = pipeline.decoder
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = self._splitter.pieces(texts)
        packed = self._packed_ids(
            pieces.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
        return pieces.ids.expanded(
            RaggedArray(ids, counts_to_offsets(counts))
        ).to_arrow()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text. Tokens are joined with spaces if the tokenizer file defines no decoder."""
        ragged = RaggedArray(
            ids.flatten().fill_null(-1).to_numpy(),
            counts_to_offsets(ids.value_lengths().to_numpy()),
        )
        unknown_id = len(self._texts) - 1
        texts = self._texts.take(
            np.where(
                ragged.values < 0, unknown_id, np.minimum(ragged.values, unknown_id)
            )
        )
        valid_ids = ragged.where(texts.is_valid().to_numpy(zero_copy_only=False))
        tokens = pa.ListArray.from_arrays(
            pa.array(valid_ids.offsets, pa.int32()), texts.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        cache = self._remembered
        if len(cache) > MAX_CACHED_PIECES:
            cache.clear()
        packed = list(map(cache.get, pieces))
        misses = {
            index: self._splitter.units(pieces[index])
            for index, ids in enumerate(packed)
            if ids is None
        }
        special = {token_id: [token_id] for token_id in self._special.values()}
        unit_ids = (
            encode_words(
                set(itertools.chain.from_iterable(misses.values())) - special.keys(),
                self._table,
            )
            | special
        )
        for index, units in misses.items():
            packed[index] = array(
                "i", [token_id for unit in units for token_id in unit_ids[unit]]
            ).tobytes()
            if len(pieces[index]) <= MAX_CACHED_PIECE_LENGTH:
                cache[pieces[index]] = packed[index]
        return packed
