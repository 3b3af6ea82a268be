"""Prefix token counts for tokenizers that compose Unicode, lowercase and drop whitespace.

BPE merges apply within a *pre-token*: a run of letters, a run of symbols, a single digit or an
English contraction. Each prefix has a small immutable state derived from an earlier one, so when a
combining mark modifies the preceding letter, encoding resumes from the state before that letter.
"""

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.prefix_counter import SUFFIX_CACHE_SIZE, PrefixCounter
from footfall.llm.tasks import list_array
from footfall.llm.tokenizer import WordTokenizer
from footfall.llm.word_memory import WordCache
from footfall.llm.words import WHITESPACE, isin_bytes

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# The model's alphabet has no literal space, so a trailing space can mark an unfinished word.
_CONTINUATION_MARKER = " "
_CONTRACTIONS = frozenset({"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"})
# These combining marks sort last and first under Unicode canonical ordering.
_LAST_ACCENT = "\N{COMBINING GREEK YPOGEGRAMMENI}"
_FIRST_ACCENT = "\N{COMBINING TILDE OVERLAY}"
# No character composes with this many marks, so further marks of the same class stay uncomposed.
_ACCENTS_PER_CLASS = 4
_SAMPLE = "I'll'RE?'s12e\N{COMBINING ACUTE ACCENT}\N{LATIN SMALL LIGATURE FI}"


class _TokenList(NamedTuple):
    """Persistent list of ``size`` tokens: ``below``, then a slice of ``items`` up to ``end``."""

    below: Self | None = None
    items: Sequence[str] = ()
    end: int = 0
    size: int = 0

    def backwards(self) -> Iterator[str]:
        node = self
        while node.below is not None:
            for offset in range(1, node.size - node.below.size + 1):
                yield node.items[node.end - offset]
            node = node.below

    def dropping(self, n: int) -> Self:
        node, size = self, self.size - n
        while node.below is not None and node.below.size >= size:
            node = node.below
        return _TokenList(node.below, node.items, node.end - node.size + size, size)

    def plus(self, items: Sequence[str], start: int = 0) -> Self:
        return _TokenList(self, items, len(items), self.size + len(items) - start)


class _PrefixState(NamedTuple):
    """Tokenizer state for a prefix of ``total`` tokens.

    ``before`` counts the tokens preceding the last pre-token. If ``kind`` is non-empty, that
    pre-token can be extended, and ``tokens`` is its encoding as an unfinished word. ``opened`` is
    the text starting at an apostrophe that may still become a contraction.
    """

    total: int = 0
    kind: str = ""
    before: int = 0
    tokens: _TokenList = _TokenList()
    opened: str = ""
    before_opened: int = 0


class WordCounter(PrefixCounter):
    def __init__(self, tokenizer: WordTokenizer):
        super().__init__(tokenizer)
        self._normalise = lru_cache(SUFFIX_CACHE_SIZE)(
            tokenizer.library.normalizer.normalize_str
        )
        self._word_steps = WordCache(self._steps)
        self._describe = cache(self._spelling_and_kind)
        sample = _SAMPLE + "".join(
            special + special.upper() for special in tokenizer.specials
        )
        if self._word_counts(sample) != [
            len(tokenizer.encode(prefix)) for prefix in accumulate(sample)
        ]:
            raise ValueError(
                "The tokenizer normalises or splits words in an unknown way."
            )

    def tables(self, texts: pa.Array) -> pa.Array:
        words = self.tokenizer.split(texts)
        word_deltas, _ = self._word_steps.map(words)

        lead_bytes = words.data.translate(None, _CONTINUATION_BYTES)
        deltas = np.zeros(len(lead_bytes), np.int32)
        deltas[~isin_bytes(lead_bytes, WHITESPACE)] = np.frombuffer(
            word_deltas, np.int16
        )

        # Each text's leading space represents its empty prefix.
        sizes = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
        counts = np.cumsum(deltas[: sizes.sum()], dtype=np.int32)
        counts -= np.repeat(counts[np.cumsum(sizes) - sizes], sizes)
        return list_array(sizes, counts)

    def _word_counts(self, word: str) -> list[int]:
        """Count tokens per prefix, with a list-based fast path for words of plain letters."""
        if not self.tokenizer.spell_plain(word):
            return super()._word_counts(word)
        counts: list[int] = []
        tokens: list[str] = []
        for character in word:
            symbols = self.tokenizer.spelling[ord(character)]
            n_dropped, tail = self._extend(reversed(tokens), symbols)
            counts.append(len(tokens) - n_dropped + len(tail))
            self._grow(tokens, symbols)
        return counts

    def _ordinary_counts(self, text: str) -> Iterator[int]:
        state = _PrefixState()
        for cluster in self._clusters(text):
            for state in self._through_cluster(state, cluster):
                yield state.total

    def _clusters(self, text: str) -> Iterator[str]:
        """Split text into clusters of characters that normalisation may compose or reorder."""
        start = 0
        for end in range(1, len(text)):
            if not (
                self._is_accent(text[end]) or self._fuse(text[start:end], text[end])
            ):
                yield text[start:end]
                start = end
        yield text[start:]

    def _through_cluster(
        self, state: _PrefixState, cluster: str
    ) -> Iterator[_PrefixState]:
        """Yield the state after each character of a cluster, in constant time per character.

        Marks are sorted by combining class, so a new one may be inserted between earlier ones.
        Only the first few of each class are normalised. The rest (``overflow``) are encoded
        incrementally and spliced in.
        """
        sample, class_counts, overflow = "", Counter(), {}
        for character in cluster:
            is_accent = self._is_accent(character)
            for part in self._normalise(character) if is_accent else character:
                mark_class = unicodedata.combining(part) if is_accent else 0
                class_counts[mark_class] += is_accent
                if class_counts[mark_class] > _ACCENTS_PER_CLASS:
                    self._grow(
                        overflow.setdefault(mark_class, []), self._describe(part)[0]
                    )
                else:
                    sample += part
                if class_counts[mark_class] <= _ACCENTS_PER_CLASS + 1:
                    head, runs = self._lay_out(state, self._normalise(sample), overflow)
            yield self._splice(head, runs) if runs else head

    def _lay_out(
        self, state: _PrefixState, sample: str, overflow: dict[int, list[str]]
    ) -> tuple[_PrefixState, list[Sequence[str]]]:
        """Return the state before the first overflow mark and the token runs that follow it."""
        ends = {
            unicodedata.combining(character): n for n, character in enumerate(sample, 1)
        }
        boundaries = [
            *(ends[mark_class] for mark_class in sorted(overflow)),
            len(sample),
        ]
        runs = []
        for mark_class, (start, end) in zip(
            sorted(overflow), pairwise(boundaries), strict=True
        ):
            symbols = "".join(
                self._describe(character)[0] for character in sample[start:end]
            )
            runs += [overflow[mark_class], self._tokens(symbols + _CONTINUATION_MARKER)]
        return reduce(self._append, sample[: boundaries[0]], state), runs

    def _splice(self, head: _PrefixState, runs: list[Sequence[str]]) -> _PrefixState:
        """Append token runs to ``head``, re-encoding only at the boundaries.

        Each run is a valid encoding on its own, so once a token is unchanged the rest are reused.
        """
        tokens = head.tokens
        for run in runs:
            for n, token in enumerate(run, 1):
                tokens = self._with_ending(tokens, token + _CONTINUATION_MARKER)
                if tokens.items[-1] == token:
                    tokens = tokens.plus(run, start=n)
                    break
        final_tokens = self._with_ending(tokens.dropping(1), next(tokens.backwards()))
        return _PrefixState(
            head.before + final_tokens.size, head.kind, head.before, tokens
        )

    def _append(self, state: _PrefixState, character: str) -> _PrefixState:
        """Return the state after appending one normalised character."""
        symbols, kind = self._describe(character)
        contraction = state.opened and state.opened[:3] + character
        n_before_contraction = state.before_opened
        if contraction in _CONTRACTIONS:
            return _PrefixState(n_before_contraction + len(self._tokens(contraction)))
        if not symbols:
            return _PrefixState(state.total)
        n_before, tokens = state.before, state.tokens
        if not kind or kind != state.kind:
            n_before, tokens = state.total, _TokenList()
            if character == "'":
                contraction = character
                n_before_contraction = n_before
        n_dropped, tail = self._extend(tokens.backwards(), symbols)
        total = n_before + tokens.size - n_dropped + len(tail)
        tokens = self._with_ending(tokens, symbols + _CONTINUATION_MARKER)
        return _PrefixState(
            total, kind, n_before, tokens, contraction, n_before_contraction
        )

    def _with_ending(self, tokens: _TokenList, suffix: str) -> _TokenList:
        n_dropped, tail = self._extend(tokens.backwards(), suffix)
        return (tokens.dropping(n_dropped) if n_dropped else tokens).plus(tail)

    def _grow(self, tokens: list[str], symbols: str) -> None:
        n_dropped, tail = self._extend(reversed(tokens), symbols + _CONTINUATION_MARKER)
        tokens[len(tokens) - n_dropped :] = tail

    def _stay_apart(self, left: str, right: str) -> bool:
        stripped = right.removesuffix(self.tokenizer.word_end)
        return self._merge(
            left + stripped + (_CONTINUATION_MARKER if stripped == right else "")
        ) == (left, right)

    def _spelling_and_kind(self, character: str) -> tuple[str, str]:
        """Return the character's representation in the model's alphabet and its kind.

        The kind is "a" if it forms a pre-token with letters, "!" if with symbols, or else empty.
        """
        split = self.tokenizer.library.pre_tokenizer.pre_tokenize_str
        kind = "".join(
            probe for probe in "a!" if len(split(probe + character + probe)) == 1
        )
        return "".join(pre_token for pre_token, _ in split(character)), kind

    def _is_accent(self, character: str) -> bool:
        """Check whether the tokenizer reorders combining marks across this character.

        Queries the tokenizer directly because it may use an older Unicode version.
        """
        return self._normalise(_LAST_ACCENT + character + _FIRST_ACCENT).endswith(
            _LAST_ACCENT
        )

    def _fuse(self, cluster: str, character: str) -> bool:
        """Check whether normalisation composes ``character`` with ``cluster``.

        Apart from accents, only vowel signs and Hangul jamo are composed.
        """
        if (
            unicodedata.category(character)[0] != "M"
            and not "\u1161" <= character <= "\u11c2"
        ):
            return False
        uncomposed = self._normalise(cluster[-4:]) + self._normalise(character)
        return self._normalise(cluster[-4:] + character) != uncomposed
