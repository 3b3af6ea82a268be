"""Pack documents into training sequences that each hold a target mixture of sources.

Each source is a token queue made of its documents in a seeded random order. Deficit round-robin
interleaves the queues, and its output is split into sequences. The random order is bucketed into
*cells* of bounded size, each holding a segment of every queue. The schedule is computed from the
segment sizes alone, so the token ids are shuffled only once, to cogroup them with their cell's
round-robin turns. The result does not depend on the partitioning.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import draw
from footfall.llm.round_robin import schedule
from footfall.llm.tasks import map_cogroups, text_udf
from footfall.llm.tokenizer import encode_texts, id_type, load_tokenizer
from footfall.llm.words import concat_ranges
from footfall.operators.joins import broadcast_if_small, lookup
from footfall.sources.scratch import materialize

PIECES = """
    doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary
"""
TOKENS_PER_CELL = 2**20

_ID = np.dtype("<u4")
_HEAP_ROW_BYTES = 64


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    mixture: Mapping[str, float] | None = None,
    grain: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split documents into ``PIECES`` rows and assign them to sequences of ``length`` tokens.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only
    that id. Every token belongs to exactly one piece and is stored in ``ids`` as a little-endian
    uint32; long texts span multiple sequences. Only the last sequence can be partially filled.
    Duplicate rows are packed separately, and empty input returns no pieces.

    Every source, including null, gets its own queue, with no limit on the number of sources.
    ``mixture`` maps sources to their share of each sequence. Unlisted sources split the remainder
    in proportion to their sizes, so the default matches the corpus distribution. When a queue is
    exhausted, the others take over its share. A larger ``grain`` gives small sources longer
    pieces, but they then reach their share only on average over several sequences.
    """
    if length < 1 or grain < 1:
        raise ValueError("The length of a sequence and the grain must be positive.")
    stored_id = id_type(load_tokenizer(tokenizer_path))
    encode_udf = text_udf(partial(encode_texts, tokenizer_path), "binary")
    encoded = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        draw(seed, "doc_id", "text").alias("draw"),
        encode_udf("text").alias("ids"),
    )
    doc_tokens = (F.octet_length("ids") / stored_id.itemsize).cast("long") + 1
    new_cols = {"doc_tokens": doc_tokens, "row_id": F.monotonically_increasing_id()}
    bucketed = _assign_cells(
        materialize(encoded.withColumns(new_cols), compression="zstd")
    )

    segments = bucketed.groupBy("source", "cell").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    turns = schedule(materialize(segments), mixture or {}, length, grain)
    split_cell = partial(_split_cell, length, stored_id, end_id)
    return map_cogroups(bucketed, turns, "cell", split_cell, PIECES)


def assemble(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``ids``, ``n_tokens`` and ``piece_offsets``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    padding = F.lit(np.array(pad_id, _ID).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, (padded_length * _ID.itemsize).cast("int"), padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _assign_cells(encoded: DataFrame) -> DataFrame:
    """Add a ``cell`` column that buckets rows by their random ``draw``.

    Duplicate rows share a draw, which can cause skew. A hot key (``heap``) that would overflow a
    cell is salted across dedicated cells. Its rows are identical, so the result does not depend
    on which row lands in which cell.
    """
    n_cells = F.ceil(F.sum("doc_tokens") / TOKENS_PER_CELL).alias("n_cells")
    hot_keys = encoded.groupBy("source", "draw").agg(n_cells).where("n_cells > 1")
    hot_keys = materialize(
        hot_keys.select(F.xxhash64("source", "draw").alias("heap"), "n_cells")
    )
    hot_keys = broadcast_if_small(hot_keys, hot_keys.count(), _HEAP_ROW_BYTES)
    df = lookup(
        encoded.withColumn("heap", F.xxhash64("source", "draw")),
        hot_keys,
        ["heap"],
        "left",
    )
    cell = F.struct(
        F.floor(F.col("draw") * (encoded.select(n_cells).first()[0] or 1)).alias(
            "band"
        ),
        F.when(F.col("n_cells").isNotNull(), F.col("heap")).alias("heap"),
        F.pmod(F.xxhash64("row_id"), "n_cells").alias("part"),
    )
    return df.select(
        "doc_id", "source", "draw", "doc_tokens", "ids", cell.alias("cell")
    )


def _split_cell(
    length: int, stored_id: np.dtype, end_id: int, docs: pa.Table, turns: pa.Table
) -> pa.Table:
    """Concatenate a cell's segments and split them at document, turn and sequence boundaries."""
    docs = docs.sort_by([(name, "ascending") for name in ("source", "draw", "doc_id")])
    turns = turns.sort_by([(name, "ascending") for name in ("source", "output")])
    doc_tokens = docs["doc_tokens"].to_numpy()
    turn_tokens = turns["tokens"].to_numpy()
    doc_starts, turn_starts = (
        np.cumsum(sizes) - sizes for sizes in (doc_tokens, turn_tokens)
    )
    turn_offsets = turns["output"].to_numpy()
    shifts = turn_offsets - turn_starts

    first_seq_ids = turn_offsets // length
    n_splits = (turn_offsets + turn_tokens - 1) // length - first_seq_ids
    seq_starts = concat_ranges(first_seq_ids + 1, n_splits) * length - np.repeat(
        shifts, n_splits
    )
    piece_starts = np.unique(np.concatenate([doc_starts, turn_starts, seq_starts]))
    bounds = np.append(piece_starts, doc_tokens.sum())

    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), stored_id).astype(_ID)
    ids = np.insert(ids, np.cumsum(doc_tokens - 1), end_id)
    buffers = [
        None,
        pa.py_buffer((bounds * _ID.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]

    doc_indices = np.searchsorted(doc_starts, piece_starts, "right") - 1
    output_offsets = (
        piece_starts + shifts[np.searchsorted(turn_starts, piece_starts, "right") - 1]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "source": docs["source"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": output_offsets // length,
            "offset": output_offsets % length,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_starts), buffers),
        }
    )
