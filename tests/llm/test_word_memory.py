import pyarrow as pa
import pytest

from footfall.llm import word_memory
from footfall.llm.words import WordSpans
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, split_words


@pytest.mark.parametrize("n_slots", [1, 64, 2**16])
def test_cached_values_match_computed_values_despite_hash_collisions(
    monkeypatch, n_slots
):
    def compute_value(word):
        computed.append(word)
        return word.encode() * (len(word) % 4)

    monkeypatch.setattr(word_memory, "_SLOTS", n_slots)
    varied_length_text = " ".join(letter * n for letter in "a\0é" for n in range(1, 45))
    cache = word_memory.WordCache(compute_value)
    computed = []
    for texts in [[*EDGE_CASE_TEXTS, prose(1, 300), varied_length_text]] * 2 + [
        [None],
        ["last"],
        ["last"],
    ]:
        computed.clear()
        data, offsets = cache.map(WordSpans.of(pa.array(texts, pa.string())))
        n_computed = len(computed)
        actual = [bytes(data)[start:end] for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            b"".join(map(compute_value, split_words(text))) for text in texts
        ]
    assert n_computed == 0
