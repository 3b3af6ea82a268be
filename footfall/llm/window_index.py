"""A distributed hash index of word windows, probed with every window in a corpus.

Texts are partitioned into *shards* of bounded size (the ``parcel`` column), and the index into hash
*buckets*. Each shard sends one row per bucket, containing its index entries and 32-bit truncated
hashes of its other windows. Hashes are deduplicated within each shard to limit skew: even a passage
that makes up a third of the corpus adds at most one value per shard to its bucket. Matched entries
are sent back to the shards, so the texts are never shuffled to the buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import map_cogroups, map_groups
from footfall.llm.words import WordSpans, concat_ranges

# Index entry: the window's hash, its text's ``doc_id`` and ``text_id``, and its word offset.
ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("text_id", "<i8"), ("place", "<i4")]
)

_PROBE_DTYPE = np.dtype("<u4")
_SHARDS_PER_BUCKET = 2


@dataclass(frozen=True)
class Hits:
    """Index matches: the window at word ``at[i]`` of ``words`` has the hash of ``entries[i]``."""

    texts: pa.Table
    words: WordSpans
    at: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class WindowIndex:
    """Index of each text's ``width``-word windows that start at a multiple of ``stride``.

    Windows are deduplicated, keeping the first by ``doc_id``, ``text_id`` and word offset.
    """

    width: int
    stride: int
    words_per_parcel: int

    def probe(
        self,
        texts: DataFrame,
        n_words: int,
        process_hits: Callable[[Hits], pa.Table],
        schema: str,
        include_self_hits: bool = False,
    ) -> DataFrame:
        """Index ``(doc_id, text_id, text)`` rows, probe every window and apply ``process_hits``.

        Unique windows produce no hits. With ``include_self_hits``, the source window of each
        matched entry is guaranteed to appear in the hits too. ``n_words`` only controls
        partitioning and does not affect the result.
        """
        n_shards = max(ceil(n_words / self.words_per_parcel), 1)
        n_buckets = ceil(n_shards / _SHARDS_PER_BUCKET)
        shards = texts.withColumn("parcel", _shard_id(n_shards))
        packets = map_groups(
            shards,
            "parcel",
            lambda shard: self._packets(shard, n_buckets),
            "bucket bigint, sender bigint, entries binary, probes binary",
        )
        candidates = map_groups(
            packets,
            "bucket",
            lambda bucket: _probe_bucket(bucket, include_self_hits),
            "parcel bigint, entries binary",
        )
        return map_cogroups(
            shards,
            candidates,
            "parcel",
            lambda *tables: process_hits(self._hits(*tables)),
            schema,
        )

    def _windows(
        self, shard: pa.Table
    ) -> tuple[pa.Table, WordSpans, np.ndarray, np.ndarray]:
        texts = shard.sort_by([("doc_id", "ascending"), ("text_id", "ascending")])
        words = WordSpans.of(texts["text"].combine_chunks())
        return texts, words, *words.rolling(self.width)

    def _packets(self, shard: pa.Table, n_buckets: int) -> pa.Table:
        texts, words, starts, keys = self._windows(shard)
        indexed = np.flatnonzero(words.places[starts] % self.stride == 0)
        indexed = indexed[np.unique(keys[indexed], return_index=True)[1]]
        ids = (
            texts[name].to_numpy()[words.owners[starts[indexed]]]
            for name in ("doc_id", "text_id")
        )
        entries = np.rec.fromarrays(
            [keys[indexed], *ids, words.places[starts[indexed]]], ENTRY_DTYPE
        )
        probes = np.sort(np.delete(keys, indexed))
        probes = probes[_is_run_start(probes)]

        entry_buckets, probe_buckets = (
            (h >> 32) * n_buckets >> 32 for h in (entries["key"], probes)
        )
        buckets = np.union1d(
            entry_buckets[_is_run_start(entry_buckets)],
            probe_buckets[_is_run_start(probe_buckets)],
        )
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "sender": pa.repeat(shard["parcel"][0], len(buckets)),
                "entries": _pack_by_receiver(entries, entry_buckets, buckets),
                "probes": _pack_by_receiver(
                    probes.astype(_PROBE_DTYPE), probe_buckets, buckets
                ),
            }
        )

    def _hits(self, shard: pa.Table, candidates: pa.Table) -> Hits:
        """Match windows to candidates on the full hash, ruling out 32-bit false positives."""
        texts, words, starts, keys = self._windows(shard)
        entries, _ = _unpack_packets(candidates["entries"], ENTRY_DTYPE)
        entry_idx = pc.index_in(keys, pa.array(entries["key"].copy()))
        is_hit = np.asarray(entry_idx.is_valid())
        return Hits(
            texts, words, starts[is_hit], entries[entry_idx.drop_null().to_numpy()]
        )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))


def _probe_bucket(bucket: pa.Table, include_self_hits: bool) -> pa.Table:
    """Return, for each shard, the earliest entries matching its probes and duplicate entries."""
    senders = bucket["sender"].to_numpy()
    entries, n_entries = _unpack_packets(bucket["entries"], ENTRY_DTYPE)
    order = np.lexsort([entries[name] for name in reversed(ENTRY_DTYPE.names)])
    entries, entry_shards = entries[order], np.repeat(senders, n_entries)[order]
    is_earliest = _is_run_start(entries["key"])
    earliest_idx = np.flatnonzero(is_earliest)

    sorted_idx = earliest_idx[
        np.argsort(entries["key"][earliest_idx].astype(_PROBE_DTYPE))
    ]
    short_keys = entries["key"][sorted_idx].astype(_PROBE_DTYPE)
    probes, n_probes = _unpack_packets(bucket["probes"], _PROBE_DTYPE)
    probe_idx = np.flatnonzero(pc.is_in(probes, pa.array(short_keys)))
    lo, hi = (
        short_keys.searchsorted(probes[probe_idx], side) for side in ("left", "right")
    )
    probe_shards = np.repeat(
        senders[np.cumsum(n_probes).searchsorted(probe_idx, "right")], hi - lo
    )

    canonical_idx = earliest_idx[np.cumsum(is_earliest)[~is_earliest] - 1]
    hit_idx = np.concatenate([sorted_idx[concat_ranges(lo, hi - lo)], canonical_idx])
    shards = np.concatenate([probe_shards, entry_shards[~is_earliest]])
    if include_self_hits:
        unique_idx = np.unique(hit_idx)
        hit_idx = np.concatenate([hit_idx, unique_idx])
        shards = np.concatenate([shards, entry_shards[unique_idx]])
    order = np.argsort(shards, kind="stable")
    receivers = np.unique(shards)
    packed = _pack_by_receiver(entries[hit_idx[order]], shards[order], receivers)
    return pa.table({"parcel": receivers, "entries": packed})


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def _pack_by_receiver(
    values: np.ndarray, dest_ids: np.ndarray, receivers: np.ndarray
) -> pa.Array:
    """Group ``values`` by ``dest_ids`` and pack them into one binary value per receiver.

    ``dest_ids`` and ``receivers`` must both be sorted in ascending order.
    """
    offsets = np.append(dest_ids.searchsorted(receivers), len(values)) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(receivers), buffers)


def _unpack_packets(
    packets: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all packets and the number of values in each."""
    sizes = pc.binary_length(packets).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(packets.to_pylist()), dtype), sizes
