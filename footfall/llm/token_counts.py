"""Exact token counts for every prefix of a text, computed by dynamic programming.

The counts are stored in a column alongside the text, so token budget checks and truncation are
plain column expressions and need no re-tokenization.
"""

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.prefix_counter import PrefixCounter
from footfall.llm.spaced_tokenizers import SPACE_MARKER, SpacedTokenizer
from footfall.llm.tasks import list_array, text_udf
from footfall.llm.tokenizer import WordTokenizer, load_tokenizer
from footfall.llm.word_prefixes import WordCounter

_REMEMBERED_WORDS, _LONGEST_REMEMBERED = 2**19, 64
_BEFORE_SPACES = re.compile(rf"(?<=[^\s{SPACE_MARKER}])(?= )")
# A prefix ending up to this many characters into a piece may be pre-tokenized differently, as in a
# run of spaces or a contraction.
_UNSETTLED_CHARS = 2


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of the first ``n`` characters.

    Each count matches tokenizing that prefix on its own, so counts are not monotonic: a complete
    word often has fewer tokens than its prefix. Null or empty text produces ``[0]``. Rows are
    processed independently with no shuffle, in time and memory linear in the text length.
    Duplicate rows are preserved.
    """
    prefix_counts_udf = text_udf(
        partial(_prefix_count_tables, tokenizer_path), "array<int>"
    )
    return docs.withColumn("prefix_tokens", prefix_counts_udf("text"))


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def tokens_of_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return F.get("prefix_tokens", F.least(F.lit(n_chars), F.size("prefix_tokens") - 1))


def max_prefix_chars(budget: Column | int) -> Column:
    """Return the longest prefix length within ``budget`` tokens, or -1 for a negative budget."""
    within_budget = F.transform("prefix_tokens", lambda n_tokens: n_tokens <= budget)
    position_from_end = F.when(total_tokens() <= budget, 1).otherwise(
        F.array_position(F.array_append(F.reverse(within_budget), True), True)
    )
    return F.size("prefix_tokens") - position_from_end


def truncated(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most ``budget`` tokens."""
    return F.left("text", max_prefix_chars(budget).cast("int"))


def _prefix_count_tables(tokenizer_path: str, texts: pa.Array) -> pa.Array:
    return _load_counter(tokenizer_path).tables(texts)


class _SpacedCounter(PrefixCounter):
    """Prefix counter for tokenizers that preserve whitespace and attach it to the next word."""

    def __init__(self, tokenizer: SpacedTokenizer):
        super().__init__(tokenizer)
        self._recall = lru_cache(_REMEMBERED_WORDS)(self._steps)

    def _word_steps(self, word: str) -> bytes:
        return (
            self._recall(word)
            if len(word) <= _LONGEST_REMEMBERED
            else self._steps(word)
        )

    def tables(self, texts: pa.Array) -> pa.Array:
        tables = [self._table(text or "") for text in texts.to_pylist()]
        return list_array([len(table) for table in tables], np.concatenate(tables))

    def _table(self, text: str) -> np.ndarray:
        prefix = self.tokenizer.lead
        deltas = b"".join(map(self._word_steps, _BEFORE_SPACES.split(prefix + text)))
        return np.insert(
            np.frombuffer(deltas, np.int16).cumsum(dtype=np.int32)[len(prefix) :], 0, 0
        )

    def _ordinary_counts(self, text: str) -> Iterator[int]:
        prev_piece = ""
        prev_token_offset = 0
        token_offset = 0
        for piece in self.tokenizer.pieces(text):
            tokens: list[str] = []
            for length, character in enumerate(piece, 1):
                n_dropped, tail = self._extend(
                    reversed(tokens), self.tokenizer.spell(character)
                )
                tokens[len(tokens) - n_dropped :] = tail
                if length <= _UNSETTLED_CHARS:
                    yield prev_token_offset + self.tokenizer.count(
                        prev_piece + piece[:length]
                    )
                else:
                    yield token_offset + len(tokens)
            prev_piece = piece
            prev_token_offset = token_offset
            token_offset = token_offset + len(tokens)


@lru_cache(1)
def _load_counter(tokenizer_path: str) -> PrefixCounter:
    tokenizer = load_tokenizer(tokenizer_path)
    return (WordCounter if isinstance(tokenizer, WordTokenizer) else _SpacedCounter)(
        tokenizer
    )
