"""Language-agnostic text quality features based on character composition, word statistics and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderwake.llm.words import RaggedArray, TokenizedTexts

# Regex for each word type, applied to individual words as a substring match.
_WORD_TYPE_PATTERNS = {
    "shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "letterless_words": r"^\P{L}*$",
    "words_with_digits": r"[0-9]",
    "words_with_symbols": r"[#$%&*+<=>@\\^_`{|}~]",
    "words_with_marks_in_a_row": r"[[:punct:]]{2}",
    "sentence_ends": r"[.!?。！？]$",
    "clause_ends": r"[,;:，、]$",
}
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    *_WORD_TYPE_PATTERNS,
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "log_words_per_line",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Most are fractions of the word count; all are 0 if it has no words."""
    words = TokenizedTexts.split(texts)
    word_ids = words.ids
    line_ids = TokenizedTexts.from_pieces(pc.split_pattern(texts, "\n")).ids
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    type_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_TYPE_PATTERNS.values()
    )
    word_features = [
        lengths,
        lengths <= _SHORT_WORD,
        lengths >= _LONG_WORD,
        *(np.asarray(mask) for mask in type_masks),
    ]
    repeats_previous = np.append(False, np.diff(word_ids.values, append=-1) == 0)
    repeats_previous[word_ids.offsets] = False
    word_counts = np.maximum(word_ids.counts, 1)
    return np.column_stack(
        [
            np.log1p(word_ids.counts),
            *(
                word_ids.sums(feature[word_ids.values]) / word_counts
                for feature in word_features
            ),
            word_ids.sums(repeats_previous[:-1]) / word_counts,
            *(
                _duplicate_ratio(items)
                for items in (word_ids, words.shingle_hashes(3), line_ids)
            ),
            np.log1p(word_ids.counts / np.maximum(line_ids.counts, 1)),
        ]
    )


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return (items.counts - items.distinct().counts) / np.maximum(items.counts, 1)
