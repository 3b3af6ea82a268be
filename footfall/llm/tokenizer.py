"""BPE tokenizer loading and text encoding, with per-word caching for word-level tokenizers.

A word-level tokenizer discards whitespace and marks the last token of each word, so a text can be
encoded by concatenating the tokens of its words. Each worker caches recently seen words.
"""

import os
import string
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm.spaced_tokenizers import (
    ByteTokenizer,
    PieceTokenizer,
    SpacedTokenizer,
)
from footfall.llm.word_memory import WordCache
from footfall.llm.words import WordSpans, isin_bytes

_LETTERS = string.ascii_letters.encode()
_NON_LETTER_MARKER = "\0"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _CharacterTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's entry."""

    def __init__(self, entry: Callable[[str], str]):
        self._entry = entry

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._entry(chr(code_point)))


class WordTokenizer:
    """BPE with an end-of-word suffix that discards whitespace. Special tokens are recognized."""

    def __init__(self, backend: Tokenizer):
        self.library = backend
        self.n_ids = backend.get_vocab_size()
        self.word_end: str = backend.model.end_of_word_suffix
        if not self.word_end or self.encode("a.\n b") != self.encode("a . b"):
            raise ValueError(
                "The tokenizer does not both mark word ends and drop spaces."
            )

        self.id_type = id_type(self)
        self.specials = {
            t.content for t in self.library.get_added_tokens_decoder().values()
        }
        self.spelling = _CharacterTable(
            lambda character: "".join(self.pieces(character))
        )
        self._letter_spelling = _CharacterTable(self._spell_letter)
        self._stops = "".join(
            set(string.punctuation).difference(*self.specials)
        ).encode()
        self.word_ids = WordCache(self._word_ids)

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def merge(self, symbols: str) -> tuple[str, ...]:
        return tuple(token.value for token in self.library.model.tokenize(symbols))

    def split(self, texts: pa.Array) -> WordSpans:
        """Split on whitespace and before punctuation that follows a letter."""
        words = WordSpans.of(texts)
        is_boundary = (
            isin_bytes(words.data, _LETTERS)[:-1]
            & isin_bytes(words.data, self._stops)[1:]
        )
        return words.cut_at(np.flatnonzero(is_boundary) + 1)

    def spell_plain(self, word: str) -> str | None:
        """Map a letters-only NFC word to the model's alphabet; return None for any other word."""
        symbols = word.translate(self._letter_spelling)
        is_plain = _NON_LETTER_MARKER not in symbols and unicodedata.is_normalized(
            "NFC", word
        )
        return symbols if is_plain else None

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the model's alphabet. Merges never cross pieces."""
        normalized = self.library.normalizer.normalize_str(text)
        return [
            piece
            for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _spell_letter(self, character: str) -> str:
        symbols = self.spelling[ord(character)]
        return (
            symbols
            if self.pieces(f"a{character}a") == [f"a{symbols}a"]
            else _NON_LETTER_MARKER
        )

    def _word_ids(self, word: str) -> bytes:
        symbols = self.spell_plain(word)
        ids = (
            [t.id for t in self.library.model.tokenize(symbols)]
            if symbols
            else self.encode(word)
        )
        return array(self.id_type.char, ids).tobytes()


@lru_cache(1)
def load_tokenizer(path: str) -> WordTokenizer | SpacedTokenizer:
    """Load a tokenizer, caching one per process. ``path`` must be readable on every executor.

    ``.model`` files are loaded with SentencePiece and all others with ``tokenizers``. No special
    tokens are added, and truncation and padding are disabled. Raises ``ValueError`` for an
    unsupported tokenizer type.
    """
    if path.endswith(".model"):
        return PieceTokenizer(path)
    backend = Tokenizer.from_file(path)
    backend.no_truncation()
    backend.no_padding()
    end_of_word_suffix = getattr(backend.model, "end_of_word_suffix", None)
    return WordTokenizer(backend) if end_of_word_suffix else ByteTokenizer(backend)


def id_type(tokenizer: WordTokenizer | SpacedTokenizer) -> np.dtype:
    """Return the unsigned integer dtype used to store the tokenizer's token ids."""
    return np.dtype(np.uint16 if tokenizer.n_ids <= 2**16 else np.uint32)


def encode_texts(path: str, texts: pa.Array) -> pa.Array:
    """Encode each text as a binary of packed ``id_type`` token ids. Null is treated as empty."""
    tokenizer = load_tokenizer(path)
    if isinstance(tokenizer, SpacedTokenizer):
        encoded = (tokenizer.encode(text or "") for text in texts.to_pylist())
        return pa.array(
            [np.array(ids, id_type(tokenizer)).tobytes() for ids in encoded]
        )
    data, offsets = tokenizer.word_ids.map(tokenizer.split(texts))
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), data]
    )
