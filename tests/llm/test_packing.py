from collections import Counter
from fractions import Fraction
from zlib import crc32

import numpy as np
import pytest

from footfall.llm import packing
from footfall.llm.packing import assemble, pack
from footfall.llm.queries import packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def decode_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def deficit_round_robin(sizes, quanta, grain):
    """Return the source of each token under deficit round-robin scheduling."""
    remaining = dict(sizes)
    deficits = dict.fromkeys(sizes, 0)
    schedule = []
    while any(remaining.values()):
        for source, quantum in quanta.items():
            n_grains, deficits[source] = divmod(deficits[source] + quantum, grain)
            n_tokens = min(n_grains * grain, remaining[source])
            remaining[source] -= n_tokens
            schedule += [source] * n_tokens
    return schedule


def test_packs_each_token_exactly_once_without_gaps(spark, tmp_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 5000),
        *(prose(n, 10 * n) for n in range(1, 30)),
    ]
    docs = [
        (id, text, None, [None, "a", "b", "b"][id % 4]) for id, text in enumerate(texts)
    ]
    pieces = packed_pieces(spark, write_corpus(tmp_path, documents=docs))
    tokens = [[*encode(text), 1] for text in texts]

    global_offset, doc_offsets = 0, Counter()
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        piece_tokens = tokens[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == crc32(np.array(piece_tokens, "<u4").tobytes())
        global_offset += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == dict(enumerate(map(len, tokens)))


def test_pieces_preserve_document_token_ids_for_any_tokenizer(spark, any_tokenizer):
    vocabulary, encode = any_tokenizer
    texts = [*EDGE_CASE_TEXTS, prose(0, 500)]
    pieces = pack(table(spark, enumerate(texts)).coalesce(1), vocabulary, 2, length=64)
    tokens_by_doc = [[] for _ in texts]
    for id, _, ids in collect_sorted_rows(pieces, "doc_id", "start", "ids"):
        tokens_by_doc[id] += decode_token_ids(ids)
    assert tokens_by_doc == [[*encode(text), 2] for text in texts]


def test_order_matches_deficit_round_robin_regardless_of_partitioning(
    spark, vocabulary
):
    docs = [(n, prose(n, 20 + n), None, ["a", "b", None][n % 3]) for n in range(30)]
    docs = with_conflicting_columns(
        table(spark, docs), "ids queue cell draw start length"
    )
    shares = {None: Fraction(1, 32), "a": Fraction(21, 32), "b": Fraction(10, 32)}
    options = {"length": 72, "grain": 4, "mixture": {s: float(shares[s]) for s in "ab"}}
    pieces = pack(docs, vocabulary, 1, **options)
    sorted_rows = collect_sorted_rows(
        pieces, "sequence_id", "offset", "source", "length"
    )
    schedule = [source for *_, source, length in sorted_rows for _ in range(length)]
    quanta = {source: share * 72 for source, share in shares.items()}
    assert schedule == deficit_round_robin(Counter(schedule), quanta, grain=4)
    assert collect_sorted_rows(
        pack(docs.repartition(3), vocabulary, 1, **options)
    ) == collect_sorted_rows(pieces)


@pytest.mark.parametrize("mixture", [{}, {"s0007": 0.3}], ids=["by size", "one named"])
def test_order_matches_deficit_round_robin_with_1000_sources(
    spark, vocabulary, monkeypatch, mixture
):
    monkeypatch.setattr(packing, "TOKENS_PER_CELL", 5000)
    sources = [*(f"s{n % 1000:04}" for n in range(2000)), *["s0007"] * 1000]
    docs = [(n, prose(n, 3 + n % 23), None, source) for n, source in enumerate(sources)]
    pieces = pack(table(spark, docs + docs[:1] * 1500), vocabulary, 1, mixture=mixture)
    sorted_rows = collect_sorted_rows(
        pieces, "sequence_id", "offset", "source", "length"
    )
    schedule = [source for *_, source, length in sorted_rows for _ in range(length)]

    sizes = dict(sorted(Counter(schedule).items()))
    fixed_shares = {source: Fraction(str(share)) for source, share in mixture.items()}
    share_per_token = Fraction(
        1 - sum(fixed_shares.values()),
        len(schedule) - sum(map(sizes.get, fixed_shares)),
    )
    quanta = {
        source: fixed_shares.get(source, size * share_per_token) * 2048
        for source, size in sizes.items()
    }
    assert len(sizes) == 1000 and schedule == deficit_round_robin(
        sizes, quanta, grain=16
    )


def test_duplicate_rows_do_not_skew_cell_sizes(spark, vocabulary, monkeypatch):
    cell_sizes = []
    map_cogroups = packing.map_cogroups

    def map_cogroups_spy(docs, *args):
        cell_sizes.extend(
            tokens for _, tokens in docs.groupBy("cell").sum("doc_tokens").collect()
        )
        return map_cogroups(docs, *args)

    monkeypatch.setattr(packing, "TOKENS_PER_CELL", 500)
    monkeypatch.setattr(packing, "map_cogroups", map_cogroups_spy)
    docs = table(spark, [(max(n, 0), "a b c") for n in range(-2000, 1000)])
    assert collect_sorted_rows(pack(docs, vocabulary, 1)) == collect_sorted_rows(
        pack(docs.repartition(3), vocabulary, 1)
    )
    assert max(cell_sizes) < 1000


@pytest.mark.parametrize(
    ("copies", "last"), [(5, 4), (6, 16)], ids=["a power of two", "padded"]
)
def test_packs_and_assembles_every_duplicate_row(
    spark, vocabulary, encode, copies, last
):
    texts = ["a b c"] * 5 + [None] * (copies - 5)
    pieces = pack(
        table(spark, [(None, text) for text in texts]), vocabulary, 1, length=16
    )
    sequences = dict(
        collect_sorted_rows(assemble(pieces, 16, pad_id=9), "sequence_id", "ids")
    )
    first, second = (decode_token_ids(sequences[n]) for n in range(2))
    expected = [id for text in texts for id in [*encode(text), 1]]
    assert (len(sequences), len(first), len(second)) == (2, 16, last)
    assert sorted((first + second)[: len(expected)]) == sorted(expected)
    assert set((first + second)[len(expected) :]) <= {9}


def test_rejects_mixture_with_no_share_for_unlisted_sources(spark, vocabulary):
    with pytest.raises(ValueError, match="no source without"):
        pack(
            table(spark, [(1, "text", None, "other")]),
            vocabulary,
            1,
            mixture={"a": 1.0},
        )


def test_empty_corpus_returns_no_pieces(spark, no_corpus):
    assert packed_pieces(spark, no_corpus).collect() == []
