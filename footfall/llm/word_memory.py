"""Apply a function to every word in a batch of texts, caching results to avoid recomputation."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.words import WordSpans, mix64

# Each slot stores a word, its value and the value's length. The cache totals 64 MB.
_SLOTS, _WORD_BYTES, _VALUE_BYTES = 2**20, 24, 39
# Padding byte that never occurs in valid UTF-8.
_FILLER = 0xFF


class WordCache:
    """Direct-mapped cache of computed values for short words.

    Lookups are vectorised over a whole batch, and keys are compared byte for byte.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._slots = np.zeros((_SLOTS, _WORD_BYTES + _VALUE_BYTES + 1), np.uint8)

    def map(self, words: WordSpans) -> tuple[pa.Buffer, np.ndarray]:
        """Return the concatenated values of all words and each text's offset into that buffer."""
        encoded = words.strings().dictionary_encode()
        _, offsets, data = (
            self._values(encoded.dictionary).take(encoded.indices).buffers()
        )
        offsets = np.frombuffer(offsets, np.int32)[words.firsts]
        return data[: int(offsets[-1])], offsets

    def _values(self, words: pa.Array) -> pa.Array:
        keys, lengths = _pad_values(words, _WORD_BYTES)
        first, second, third = keys.view(np.uint64).T
        slot_idx = (mix64(first + mix64(second + mix64(third))) % _SLOTS).view(np.int64)
        entries = self._slots.take(slot_idx, axis=0)
        is_hit = (entries[:, :_WORD_BYTES] == keys).all(axis=1) & (
            lengths < _WORD_BYTES
        )

        miss_idx = np.flatnonzero(~is_hit)
        missed_words = words.take(miss_idx).to_numpy(zero_copy_only=False)
        computed = pa.array(list(map(self._compute, missed_words)), pa.binary())
        values, sizes = _pad_values(computed, _VALUE_BYTES)
        is_cacheable = (lengths[miss_idx] < _WORD_BYTES) & (sizes <= _VALUE_BYTES)
        new_entries = np.column_stack([keys[miss_idx], values, sizes.astype(np.uint8)])
        self._slots[slot_idx[miss_idx[is_cacheable]]] = new_entries[is_cacheable]

        cached = _unpad_values(entries[is_hit, _WORD_BYTES:-1], entries[is_hit, -1])
        order = np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        return pa.concat_arrays([cached, computed]).take(order)


def _pad_values(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad or truncate each value to ``width`` bytes. Return the rows and the original sizes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    data = np.frombuffer(bytes(data or b"") + bytes(width), np.uint8)
    sizes = np.diff(offsets)
    rows = sliding_window_view(data, width)[offsets[:-1]]
    return np.where(np.arange(width) < sizes[:, None], rows, np.uint8(_FILLER)), sizes


def _unpad_values(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.insert(sizes.cumsum(dtype=np.int32), 0, 0)
    data = rows[np.arange(rows.shape[1]) < sizes[:, None]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)
