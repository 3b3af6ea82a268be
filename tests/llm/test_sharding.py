from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from footfall.llm.corpus import draw
from footfall.llm.queries import stratified_shards
from footfall.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows

SOURCE_SIZES = {"hot": 700, "middling": 211, "small": 20, None: 70}
SOURCES = list(Counter(SOURCE_SIZES).elements())
DOCS = [(id, f"text {id}", None, source) for id, source in enumerate(SOURCES)]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(spark):
    docs = with_conflicting_columns(
        table(spark, DOCS), "shard slot row draw fraction row_no"
    )
    rows = assign_shards(docs, 7).orderBy("shard", "slot").collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(DOCS)))
    assert {row.fraction for row in rows} == {"mine"}
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(143))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 7) < 2 for source, size in SOURCE_SIZES.items()
        )

    def get_doc_order(df, seed):
        return [
            id
            for *_, id in collect_sorted_rows(
                assign_shards(df, 7, seed), "shard", "slot", "doc_id"
            )
        ]

    assert (
        get_doc_order(docs.repartition(5), 0)
        == [row.doc_id for row in rows]
        != get_doc_order(docs, 1)
    )


def compute_expected_shards(keyed_rows, rank_offsets, n_shards):
    """Compute ``(id, shard, slot)`` assignments from ``(source, shuffle_key, id)`` rows."""
    sizes = Counter(source for source, *_ in keyed_rows)
    ranks = Counter()
    sort_keys = []
    for source, _, id in sorted(keyed_rows, key=lambda row: row[1]):
        sort_keys.append(
            ((ranks[source] + rank_offsets[source]) / sizes[source], source or "", id)
        )
        ranks[source] += 1
    shards = [index * n_shards // len(sort_keys) for index in range(len(sort_keys))]
    assignments = enumerate(zip(sorted(sort_keys), shards))
    return [
        (id, shard, index - shards.index(shard))
        for index, ((*_, id), shard) in assignments
    ]


def test_shard_assignments_match_reference_implementation(spark, tmp_path):
    docs = [*DOCS, (-1, "long " * 2_000_000, None, "small")]
    result = stratified_shards(spark, write_corpus(tmp_path, documents=docs))
    shuffle_key = draw(0, F.to_json(F.struct("doc_id", "source", "size", "text_crc32")))
    keyed_rows = result.select("source", shuffle_key, "doc_id").collect()
    rank_offsets = dict(result.select("source", draw(0, "source")).collect())
    assert_rows(
        result.select("doc_id", "shard", "slot"),
        compute_expected_shards(keyed_rows, rank_offsets, 24),
    )


def test_fractional_rank_ties_are_broken_by_source_ascending(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.sharding.draw", lambda *_: F.lit(0.5))
    docs = table(spark, [(1, "text", None, source) for source in ("b", None, "a")] * 2)
    assert collect_sorted_rows(assign_shards(docs, 2), "shard", "slot", "source") == [
        (shard, slot, source)
        for shard in (0, 1)
        for slot, source in enumerate([None, "a", "b"])
    ]


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, tmp_path):
    docs = [*enumerate(EDGE_CASE_TEXTS), *[(None, "again")] * 40]
    result = stratified_shards(spark, write_corpus(tmp_path, documents=docs))
    payloads = [(id, (text or "").encode()) for id, text in docs]
    expected = [
        (id, len(payload) + 8, crc32(payload), "rows", None) for id, payload in payloads
    ]
    assert_rows(result.drop("shard", "slot", "source"), expected)
    assignments = collect_sorted_rows(result, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert set(counts.values()) == {2, 3}


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("footfall.llm.sharding.ROWS_PER_FILE", 15)
    docs = table(spark, DOCS[::10] + DOCS[:1] * 4)
    write_shards(docs, f"{tmp_path}/shards", 3)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), *docs.columns
    ) == collect_sorted_rows(docs)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [n for file in files for n in pq.read_table(file)["slot"].to_pylist()]
        assert (len(files), slots) == (3, list(range(35)))


def test_empty_corpus_returns_no_shard_assignments(spark, no_corpus):
    assert stratified_shards(spark, no_corpus).collect() == []
