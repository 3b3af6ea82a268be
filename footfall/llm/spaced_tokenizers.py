"""Whitespace-preserving BPE tokenizers: byte-level JSON files and SentencePiece models.

Both expose their merge boundaries: ``pieces`` pre-tokenizes a text, ``spell`` maps a character to
the model's alphabet, and ``merge`` applies BPE merges to the mapped string. ``lead`` is the prefix
that the tokenizer prepends to non-empty text; ``count`` excludes it.
"""

import re

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# This Unicode noncharacter is not in any vocabulary, so no merge can cross it.
_BOUNDARY_SENTINEL = "\U0010ffff"
_NORMALIZATION_PROBE = "A  \N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\n"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class ByteTokenizer:
    """Byte-level BPE with the default pre-tokenization regex. Special tokens are recognized."""

    lead = ""

    def __init__(self, backend: Tokenizer):
        self.library = backend
        self.n_ids = backend.get_vocab_size()
        added = backend.get_added_tokens_decoder().values()
        self.specials = {token.content for token in added}
        model = backend.model
        pre_tokenizer = backend.pre_tokenizer
        if not (
            isinstance(model, BPE)
            and not (model.dropout or model.ignore_merges or backend.normalizer)
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "The tokenizer is neither word-level nor plain byte-level BPE."
            )
        if any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added
        ):
            raise ValueError(
                "The tokenizer has added tokens that depend on white space."
            )

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def count(self, text: str) -> int:
        return len(self.encode(text))

    def pieces(self, text: str) -> list[str]:
        return [
            text[slice(*span)]
            for _, span in self.library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def spell(self, character: str) -> str:
        return self.library.pre_tokenizer.pre_tokenize_str(character)[0][0]

    def merge(self, symbols: str) -> tuple[str, ...]:
        return tuple(token.value for token in self.library.model.tokenize(symbols))


class PieceTokenizer:
    """SentencePiece BPE with byte fallback and no normalization. Treats special tokens as text."""

    lead = " "
    specials: frozenset[str] = frozenset()

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        self.n_ids = self.library.get_piece_size()
        sentinel_ids = self.encode(_BOUNDARY_SENTINEL)
        if (
            self.library.normalize(_NORMALIZATION_PROBE)
            != f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARKER)
            or not self.library.is_byte(sentinel_ids[-1])
            # BPE scores are integer ranks, whereas unigram scores are log probabilities.
            or not all(
                self.library.get_score(id).is_integer() for id in range(self.n_ids)
            )
        ):
            raise ValueError(
                "The model is no BPE with byte fallback that leaves texts unchanged."
            )
        self._n_barrier = len(sentinel_ids)
        tokens = map(self.library.id_to_piece, range(self.n_ids))
        alphabet = "".join(re.escape(token) for token in tokens if len(token) == 1)
        self.pieces = re.compile(f"[ {alphabet}]+|.", re.DOTALL).findall

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)

    def count(self, text: str) -> int:
        return len(self.merge(text))

    def spell(self, character: str) -> str:
        return character

    def merge(self, symbols: str) -> tuple[str, ...]:
        return tuple(
            self.library.encode_as_pieces(_BOUNDARY_SENTINEL + symbols)[
                self._n_barrier :
            ]
        )


SpacedTokenizer = ByteTokenizer | PieceTokenizer
