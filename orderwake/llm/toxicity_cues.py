"""Feature extraction for the toxicity classifier, and counterfactual generation for its fairness penalty."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderwake.llm.words import RaggedArray, TokenizedTexts, counts_to_offsets

# Terms that refer to groups of people. Terms on the same line can be swapped for each other.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "woman man girl boy",
        "women men girls boys",
        "female male transgender trans nonbinary",
        "gay lesbian bisexual queer straight homosexual heterosexual",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "black white asian african arab european hispanic latino indigenous",
        "american chinese indian mexican immigrant refugee",
        "africans americans arabs asians europeans indians mexicans immigrants refugees",
        "atheist buddhist catholic christian hindu jew jewish muslim sikh",
        "atheists buddhists catholics christians hindus jews muslims sikhs",
        "blind deaf disabled autistic elderly young",
    )
)

# Group-neutral replacement for any identity term.
NEUTRAL_TERM = "someone"

_STEM_LENGTHS = range(3, 8)

# A word that is harmless once may signal toxicity when repeated. Maps a suffix to a span in words: a feature is
# also emitted with the suffix if it is repeated and occurs at least once per span on average.
_REPETITION_SPANS = {"!": 320, "!!": 128}

_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")


def extract_feature_families(texts: pa.Array) -> Iterator[TokenizedTexts]:
    """Yield the texts tokenized as unigrams, prefix stems of several lengths (e.g. ``idiot-``) and bigrams.

    A word is a lowercased sequence of letters, combining marks and digits.
    """
    tokens = TokenizedTexts.split(texts)
    words_per_token = TokenizedTexts.from_pieces(
        pc.split_pattern_regex(pc.utf8_lower(tokens.vocabulary), r"[^\p{L}\p{M}\p{N}]+")
    )
    ids = tokens.ids.expanded(words_per_token.ids)
    vocabulary = words_per_token.vocabulary
    yield from _repetition_features(TokenizedTexts(ids, vocabulary), ids.counts)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[ids.values]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        eligible_ids = ids.where(word_lengths >= stem_length)
        stem_ids = RaggedArray(
            stems.indices.to_numpy()[eligible_ids.values], eligible_ids.offsets
        )
        yield from _repetition_features(
            TokenizedTexts(
                stem_ids, pc.binary_join_element_wise(stems.dictionary, "-", "")
            ),
            ids.counts,
        )
    bigram_starts = RaggedArray.ranges(ids.offsets[:-1], np.maximum(ids.counts - 1, 0))
    bigram_codes = (
        ids.values[bigram_starts.values].astype(np.int64) * len(vocabulary)
        + ids.values[bigram_starts.values + 1]
    )
    bigrams = pa.array(bigram_codes).dictionary_encode()
    bigram_words = (
        vocabulary.take(word_ids)
        for word_ids in np.divmod(
            bigrams.dictionary.to_numpy(), max(len(vocabulary), 1)
        )
    )
    yield TokenizedTexts(
        RaggedArray(bigrams.indices.to_numpy(), bigram_starts.offsets),
        pc.binary_join_element_wise(*bigram_words, " "),
    )


def _repetition_features(
    family: TokenizedTexts, text_lengths: np.ndarray
) -> Iterator[TokenizedTexts]:
    distinct_ids, counts = family.ids.tallied()
    yield TokenizedTexts(distinct_ids, family.vocabulary)
    repeated = distinct_ids.where(counts > 1)
    counts = counts[counts > 1]
    for suffix, span in _REPETITION_SPANS.items():
        frequent = repeated.where(counts * span >= text_lengths[repeated.owners])
        vocab_indices, ids = np.unique(frequent.values, return_inverse=True)
        yield TokenizedTexts(
            RaggedArray(ids, frequent.offsets),
            pc.binary_join_element_wise(
                family.vocabulary.take(vocab_indices), suffix, ""
            ),
        )


def find_feature_indices(texts: pa.Array, cues: pa.Array) -> RaggedArray:
    """Return the sorted indices into ``cues`` of the features present in each text."""
    flat_indices, width = [], max(len(cues), 1)
    for family in extract_feature_families(texts):
        feature_indices = (
            pc.index_in(family.vocabulary, cues)
            .fill_null(-1)
            .to_numpy()[family.ids.values]
        )
        flat_indices.append(
            (family.ids.owners * width + feature_indices)[feature_indices >= 0]
        )
    row_indices, feature_indices = np.divmod(
        np.unique(np.concatenate(flat_indices)), width
    )
    return RaggedArray(
        feature_indices.astype(np.int32),
        counts_to_offsets(np.bincount(row_indices, minlength=len(texts))),
    )


class TermSwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._peers = {
            term: [other for other in group if other != term]
            for group in identity_terms
            for term in group
        }
        self.pattern = rf"\b(?:{'|'.join(map(re.escape, self._peers))})\b"

    def counterfactuals(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(original, swapped)`` and ``(original, neutral)`` pairs for each sentence with an identity term."""
        for sentence in _SENTENCE_END_PATTERN.split(text.lower()):
            if re.search(self.pattern, sentence):
                yield sentence, self._about_others(sentence)
                yield sentence, re.sub(self.pattern, NEUTRAL_TERM, sentence)

    def _about_others(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def choose_replacement(match: re.Match) -> str:
            replacements = self._peers[match[0]] or [NEUTRAL_TERM]
            return replacements[sentence_hash % len(replacements)]

        return re.sub(self.pattern, choose_replacement, sentence)
