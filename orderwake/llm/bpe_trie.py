"""Batch byte-pair encoding of words in a single trie traversal.

Truncating an encoding at a token boundary gives the encoding of that prefix, so each prefix only needs its last
token as state. That token is the unique suffix of the prefix that would not merge with the preceding token.
Words with a common prefix share these states, so each is computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

_NO_MERGE_RANK = 1 << 62

# A prime larger than any token id or code point, used to pack two of them into one integer.
_RADIX = 10_000_019
_MAX_CACHE_SIZE = 300_000


class MergeTable:
    """A BPE vocabulary and its merge rules. A word's last symbol ends with ``end_suffix``, which may be empty."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_suffix: str = "",
    ):
        size = max(vocabulary.values()) + 1
        self._ranks: dict[tuple[int, int], int] = {}
        self._born = [-1] * size
        self._halves = [(0, 0)] * size
        self.lengths = [0] * size
        surface_forms = {
            token: text.removesuffix(end_suffix) for text, token in vocabulary.items()
        }
        reachable = {token for token, text in surface_forms.items() if len(text) == 1}
        for token in reachable:
            self.lengths[token] = 1
        for rank, pair in enumerate(merges):
            left, right, token = (vocabulary[text] for text in (*pair, "".join(pair)))
            if self.lengths[token] or not (self.lengths[left] and self.lengths[right]):
                raise ValueError(
                    f"the merge {pair} repeats a token, or comes before the merge of one of its halves"
                )
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right)
            ):
                reachable.add(token)
            self._ranks[left, right], self._born[token], self._halves[token] = (
                rank,
                rank,
                (left, right),
            )
            self.lengths[token] = self.lengths[left] + self.lengths[right]
        reachable_vocab = {
            text: token for text, token in vocabulary.items() if token in reachable
        }
        self._inner = {
            text: token
            for text, token in reachable_vocab.items()
            if text == surface_forms[token]
        }
        self._final = {
            surface_forms[tok]: tok
            for text, tok in reachable_vocab.items()
            if text.endswith(end_suffix)
        }
        self._longest = max(self.lengths)
        # Both caches use packed integers, which avoid the garbage collection overhead of tuples.
        self._habits: dict[int, int] = {}
        self._neighbours: set[int] = set()

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenation of two tokens yields the same two tokens.

        Undoes their merges in reverse order, checking for a higher-priority merge across the token boundary.
        """
        token_ranks = self._born
        merge_pairs = self._halves
        rank_limit = _NO_MERGE_RANK
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = merge_pairs[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def last_token(
        self, word: str, end: int, before: Sequence[int], is_final: bool
    ) -> int:
        """Return the last token of ``word[:end]``, given that ``before[i]`` is the last token of ``word[:i]``.

        Tries the cached result for the same previous token and symbol first. At most one token can be valid.
        """
        cache_key = (before[end - 1] * _RADIX + ord(word[end - 1])) * 2 + is_final
        token = self._habits.get(cache_key)
        if (
            token is not None
            and before[end - self.lengths[token]] * _RADIX + token in self._neighbours
        ):
            return token
        vocabulary = self._final if is_final else self._inner
        for start in range(max(0, end - self._longest), end):
            token = vocabulary.get(word[start:end])
            if token is not None and (
                start == 0 or self.stay_apart(before[start], token)
            ):
                break
        else:
            raise ValueError(f"the vocabulary lacks the symbol {word[end - 1]!r}")
        if len(self._neighbours) + len(self._habits) > _MAX_CACHE_SIZE:
            self._habits, self._neighbours = {}, set()
        # Don't cache a token that starts before the previous one: it may not be a suffix when this key recurs.
        if end - start <= self.lengths[before[end - 1]] + 1:
            self._habits[cache_key] = token
            self._neighbours.add(before[start] * _RADIX + token)
        return token


class _TrieNode:
    """A radix trie node for the prefix ``word[:depth]``. Path compression keeps long words from using many nodes."""

    __slots__ = ("word", "depth", "children", "is_word")

    def __init__(self, word: str, depth: int):
        self.word, self.depth = word, depth
        self.children: dict[str, _TrieNode] = {}
        self.is_word = False

    def insert(self, word: str) -> None:
        node = self
        while node.depth < len(word):
            symbol = word[node.depth]
            child = node.children.get(symbol)
            if child is None:
                child = node.children[symbol] = _TrieNode(word, len(word))
            else:
                prefix_len = node.depth + 1
                limit = min(child.depth, len(word))
                while prefix_len < limit and word[prefix_len] == child.word[prefix_len]:
                    prefix_len += 1
                if prefix_len < child.depth:
                    split_node = node.children[symbol] = _TrieNode(word, prefix_len)
                    split_node.children[child.word[prefix_len]] = child
                    child = split_node
            node = child
        node.is_word = True


def encode_words(words: Iterable[str], merge_table: MergeTable) -> dict[str, list[int]]:
    """Map each distinct word to its token ids. Words must be non-empty."""
    root = _TrieNode("", 0)
    for word in words:
        root.insert(word)
    encodings, last_tokens = {}, [-1]
    stack = [(child, 0) for child in root.children.values()]
    while stack:
        node, parent_depth = stack.pop()
        del last_tokens[parent_depth + 1 :]
        for end in range(parent_depth + 1, node.depth + bool(node.children)):
            last_tokens.append(
                merge_table.last_token(node.word, end, last_tokens, is_final=False)
            )
        if node.is_word:
            reversed_ids = [
                merge_table.last_token(
                    node.word, node.depth, last_tokens, is_final=True
                )
            ]
            end = node.depth
            while end := end - merge_table.lengths[reversed_ids[-1]]:
                reversed_ids.append(last_tokens[end])
            encodings[node.word[: node.depth]] = reversed_ids[::-1]
        stack += [(child, node.depth) for child in node.children.values()]
    return encodings
