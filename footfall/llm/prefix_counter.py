"""Incremental BPE token counting that derives each prefix's tokens from the previous prefix."""

import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import sub

import pyarrow as pa

from footfall.llm.spaced_tokenizers import SpacedTokenizer
from footfall.llm.tokenizer import WordTokenizer

SUFFIX_CACHE_SIZE = 2**17


class PrefixCounter(ABC):
    """Counts the tokens in a prefix as those of its complete words plus a trailing partial word.

    A token list is the BPE encoding of its text if and only if every adjacent pair is the encoding
    of that pair's text. A prefix's encoding is therefore that of a shorter prefix plus a short
    suffix: the shortest one whose first token forms a valid pair with the preceding token.
    """

    def __init__(self, tokenizer: WordTokenizer | SpacedTokenizer):
        self.tokenizer = tokenizer
        self._merge = tokenizer.merge
        self._tokens = lru_cache(SUFFIX_CACHE_SIZE)(self._merge)
        self._may_follow = lru_cache(SUFFIX_CACHE_SIZE)(self._stay_apart)
        special_pattern = "|".join(map(re.escape, tokenizer.specials)) or "(?!)"
        self._around_specials = re.compile(f"({special_pattern})").split

    @abstractmethod
    def tables(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every prefix of each text."""

    @abstractmethod
    def _ordinary_counts(self, text: str) -> Iterator[int]:
        """Yield the token count of each non-empty prefix of a word without special tokens."""

    def _word_counts(self, word: str) -> list[int]:
        """Return a word's prefix token counts, treating incomplete special tokens as plain text."""
        *parts, rest = self._around_specials(word)
        counts, total = [], 0
        for text, special in zip(parts[::2], parts[1::2], strict=True):
            part_counts = [
                total + n for n in (0, *self._ordinary_counts(text + special[:-1]))
            ]
            total = part_counts[len(text)] + 1
            counts += [*part_counts[1:], total]
        return counts + [total + n for n in self._ordinary_counts(rest)]

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character, packed as 16-bit integers."""
        counts = self._word_counts(word)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _extend(
        self, reversed_tokens: Iterable[str], suffix: str
    ) -> tuple[int, tuple[str, ...]]:
        """Return how many trailing tokens appending ``suffix`` drops, and their replacements."""
        n_dropped, suffix_tokens = 0, self._tokens(suffix)
        for token in reversed_tokens:
            if self._may_follow(token, suffix_tokens[0]):
                break
            n_dropped, suffix = n_dropped + 1, token + suffix
            suffix_tokens = self._tokens(suffix)
        return n_dropped, suffix_tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._merge(left + right) == (left, right)
