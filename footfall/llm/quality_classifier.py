"""Score document quality by k-nearest-neighbour voting over labelled documents.

Each text is represented as a TF-IDF vector over hashed words and word shapes, then reduced to a few
dimensions with latent semantic analysis. The labelled vectors are broadcast, and neighbours are
found by exact brute-force search in blocks of bounded size.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import draw, text_hash
from footfall.llm.tasks import Batches, text_udf
from footfall.llm.words import WordSpans

# A word shape combines the character class of the first and last byte, the length bucket, and
# whether the word repeats the previous one. The classes below are numbered from 1; class 0 covers
# lowercase letters and all non-ASCII bytes.
_BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,:;'\"()-",
    "!?",
    string.punctuation,
)
_KIND_OF = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_KINDS, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_LENGTH_STEPS = (2, 3, 4, 6, 9, 14)
_SHAPES = (len(_BYTE_KINDS) + 1, len(_BYTE_KINDS) + 1, len(_LENGTH_STEPS) + 1, 2)
_WORD_BUCKETS = 512
TERMS = _WORD_BUCKETS + int(np.prod(_SHAPES))

_PRODUCTS_PER_BLOCK = 2**20
# Cosine similarities within this tolerance are ties, as float32 products can't distinguish them.
_TIE = 1e-6


@dataclass(frozen=True)
class NeighbourModel:
    """A k-nearest-neighbour model over labelled unit ``vectors``.

    ``projection`` maps term frequencies into the latent space of those vectors.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector for a text without words."""
        return _l2_normalize(_term_frequencies(texts) @ self.projection)

    def vote(self, queries: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each query vector's nearest neighbours."""
        scores = np.zeros(len(queries))
        if len(self.labels) == 0:
            return scores
        kth = -min(n_neighbours, len(self.labels))
        labels_and_ones = np.column_stack([self.labels, np.ones_like(self.labels)])
        block_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(queries), block_size):
            cosines = queries[start : start + block_size] @ self.vectors.T
            cutoff = np.partition(cosines, kth)[:, [kth]] - _TIE
            positive, total = (
                (cosines * (cosines >= cutoff.clip(min=_TIE))) @ labels_and_ones
            ).T
            np.divide(
                positive, total, out=scores[start : start + block_size], where=total > 0
            )
        return scores.clip(0, 1)


def train_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    seed: int = 0,
) -> NeighbourModel:
    """Fit the latent space to documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are sampled, which bounds training memory (4 KB per example) and the
    size of the broadcast model. Duplicate texts are merged into one example with their mean label,
    and multiple labels for one id are averaged too. Null ids, null labels and texts without words
    are skipped.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(draw(seed, "doc_id"), "doc_id")
        .limit(max_examples)
    )
    frequencies_udf = text_udf(_packed_frequencies, "binary")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(text_hash(), "label", frequencies_udf("text").alias("terms"))
        .groupBy("text_hash")
        .agg(F.avg("label").alias("label"), F.first("terms").alias("terms"))
        .dropna()
        .orderBy("text_hash")
        .limit(max_examples)
        .coalesce(1)
    )
    fit = examples.mapInArrow(
        partial(_fit_latent_space, min(dimensions, TERMS)), "matrix binary"
    )
    projection, vectors, targets = (
        np.frombuffer(row.matrix, np.float32) for row in fit.collect()
    )
    n_components = len(projection) // TERMS
    return NeighbourModel(
        projection.reshape(TERMS, n_components),
        vectors.reshape(len(targets), n_components),
        targets,
    )


def with_quality_score(
    docs: DataFrame, model: NeighbourModel, n_neighbours: int = 7
) -> DataFrame:
    """Add ``score`` in [0, 1]: the weighted share of positive labels among the nearest examples.

    Examples tied with the k-th neighbour are included. A text with no neighbours scores 0, which
    applies to null or empty texts and to all texts if the model has no examples. Scoring reads
    only the full text of each row and needs no shuffle. Duplicate rows are preserved.
    """
    if n_neighbours < 1:
        raise ValueError("At least one neighbour must vote.")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model_bc.value.vote(model_bc.value.embed(texts), n_neighbours))

    return docs.withColumn("score", text_udf(score_texts, "double")("text"))


def _fit_latent_space(dimensions: int, examples: Batches) -> Batches:
    """Yield the model's three arrays, using a truncated decomposition of the term Gram matrix."""
    buffer, labels = bytearray(), []
    for batch in examples:
        labels += batch["label"].to_pylist()
        for frequencies in batch["terms"]:
            buffer += frequencies.as_py()
    tf = np.frombuffer(buffer, np.float32).reshape(-1, TERMS)
    idf = np.log1p((len(tf) + 1) / (np.count_nonzero(tf, axis=0) + 1), dtype=np.float32)
    tfidf = _l2_normalize(tf * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(tf))]
    matrices = (projection, _l2_normalize(tf @ projection), labels)
    yield pa.record_batch(
        {"matrix": [np.asarray(m, np.float32).tobytes() for m in matrices]}
    )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's count in each text."""
    words = WordSpans.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    hashes = words.hashes
    is_repeat = np.zeros(len(hashes), np.int64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (words.room[:-1] > 1)
    first = _KIND_OF[data[words.starts]]
    last = _KIND_OF[data[words.ends - 1]]
    length_bucket = np.digitize(words.ends - words.starts, _LENGTH_STEPS)
    shapes = _WORD_BUCKETS + np.ravel_multi_index(
        (first, last, length_bucket, is_repeat), _SHAPES
    )
    indices = (
        np.array([(hashes % _WORD_BUCKETS).view(np.int64), shapes])
        + words.owners * TERMS
    )
    counts = np.bincount(indices.ravel(), minlength=len(texts) * TERMS)
    return np.sqrt(counts, dtype=np.float32).reshape(-1, TERMS)


def _packed_frequencies(texts: pa.Array) -> pa.Array:
    """Serialize each text's term frequencies to binary, or null for a text without words."""
    rows = _term_frequencies(texts)
    return pa.array([row.tobytes() if row.any() else None for row in rows], pa.binary())


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
