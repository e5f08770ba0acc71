"""Pre-tokenize texts into words for BPE, as configured in a tokenizer file.

Words are defined by the file's own normaliser and pre-tokenizer, because the result depends on their Unicode
tables. Both are slow, so they only run on distinct text pieces that contain something other than Latin letters.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from orderwake.llm.words import TokenizedTexts

# All letters through the Unicode Latin Extended-B block. None of them combines with an adjacent letter.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_WORD_WITH_PUNCT_PATTERN = f"^([{''.join(_LATIN_LETTERS)}]+)([[:punct:]]+)$"


class WordSplitter:
    def __init__(
        self, pipeline: tokenizers.Tokenizer, special_tokens: Mapping[str, int]
    ):
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._special = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        drops_whitespace = self._words(" ab \t\n\v\f\rcd!? 1 ") == [
            "ab",
            "cd",
            "!?",
            "1",
        ]
        self._cuts_freely = drops_whitespace and all(
            re.fullmatch(r"[^\w\s]\S*", token) for token in special_tokens
        )
        normalized = {
            ch: "".join(self._words(ch)) for ch in _LATIN_LETTERS if self._cuts_freely
        }
        self._spelling = {
            ord(ch): normalized[ch]
            for ch in normalized
            if self._words(ch * 2) == [normalized[ch] * 2]
        }
        self._letters = frozenset(map(chr, self._spelling))

    def pieces(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts on whitespace and before trailing punctuation, or leave them whole if words could change."""
        if not self._cuts_freely:
            return TokenizedTexts.from_pieces(
                pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
            )
        coarse = TokenizedTexts.split(texts)
        fine = TokenizedTexts.split(
            pc.replace_substring_regex(
                coarse.vocabulary, _WORD_WITH_PUNCT_PATTERN, r"\1 \2"
            )
        )
        return TokenizedTexts(coarse.ids.expanded(fine.ids), fine.vocabulary)

    def units(self, piece: str) -> tuple[str | int, ...]:
        """Split a piece into words and special token ids, in order."""
        if self._letters.issuperset(piece):
            return (piece.translate(self._spelling),)
        units = []
        for part in self._special_pattern.split(piece):
            units += (
                [self._special[part]] if part in self._special else self._words(part)
            )
        return tuple(units)

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        if normalized and self._splitter:
            return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]
        return [normalized] if normalized else []
