"""Language identification for texts that may mix several languages.

Each language is modelled as a distribution over the byte n-grams of its words, and each text as a
mixture in which every segment of a few words comes from one language. Expectation-maximisation (EM)
estimates the mixture weights. Languages are chosen by stepwise selection: starting from the best
single language, one is added only if it improves the log-likelihood by more than a penalty, and
removed once it becomes redundant.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import add_struct_fields
from footfall.llm.tasks import Batches, list_array, slices, struct_array, text_udf
from footfall.llm.words import LOW_BYTE_MASKS, WordSpans, mix64, concat_ranges
from footfall.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4)
SEGMENT_WORDS = 8
# EM stops once no choice of weights could improve the per-segment log-likelihood by this much.
EM_TOLERANCE = 1e-7
# Together these bound the broadcast model to 64 MB.
MAX_LANGUAGES = 256
BUCKETS = 2**16

_PREDICTION_SCHEMA = """
    lang_pred string, score double, languages array<struct<lang: string, share: double>>
"""
_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
# Probability mass that each language reserves for unseen n-grams.
_SMOOTHING_MASS = 0.01
# Floor that limits how much a single outlier segment can penalise a language.
_MIN_LOG_LIKELIHOOD = -40


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model with a row of ``BUCKETS`` log-probabilities per sorted language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@scratch_scope()
def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Counts are pre-aggregated within each task, so a dominant language does not become a hot key.
    Rows with no language or no letters are ignored, and duplicate rows are each counted.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, n double"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart.")

    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    rows, buckets, n = map(
        np.asarray, counts.select(lang_idx, "bucket", "n").toArrow().columns
    )
    probabilities = np.zeros((len(languages), BUCKETS), np.float32)
    probabilities[rows, buckets] = n / np.bincount(rows, n)[rows]
    smoothed = (1 - _SMOOTHING_MASS) * probabilities + _SMOOTHING_MASS / BUCKETS
    return LanguageModel(tuple(languages), np.log(smoothed))


def with_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Add the ``languages`` detected in each full text, with their shares in descending order.

    ``lang_pred`` is the top language, with ties broken by ascending name. ``score`` is the mean
    probability of that language over independently classified segments, so it is low for mixed or
    ambiguous texts. A text may have any number of languages, each at a cost of ``penalty`` times
    the log of its segment count.

    Null texts and texts with no letters get ``und``, a score of 0 and no languages, as do all texts
    if the model is empty. Rows are scored independently on text alone, so duplicates are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(broadcast_model.value, texts, penalty)

    return add_struct_fields(docs, text_udf(predict, _PREDICTION_SCHEMA)("text"))


class _Ngrams:
    """Hashed n-grams for a slice of texts, computed once per distinct word.

    ``kinds[i]`` is the dictionary index of word ``i``. Each distinct word's n-grams are stored
    contiguously in ``buckets``, with their count in ``sizes``. An n-gram may include the space on
    either side of its word, but never extends into another word.
    """

    def __init__(self, texts: pa.Array):
        self.words = WordSpans.of(pc.utf8_lower(texts), _NON_LETTERS)
        encoded = self.words.strings().dictionary_encode()
        self.kinds = encoded.indices.to_numpy()

        vocab = WordSpans.of(encoded.dictionary)
        n_positions = vocab.ends - vocab.starts + 1
        bytes_left = np.repeat(vocab.ends + 1, n_positions) - np.arange(
            n_positions.sum()
        )
        windows = (
            vocab.eights[: len(bytes_left)] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        ngrams = (windows[:, None] & LOW_BYTE_MASKS[list(NGRAM_ORDERS)]).ravel()
        self.buckets = (mix64(ngrams) & (BUCKETS - 1)).view(np.int64)
        self.sizes = n_positions * len(NGRAM_ORDERS)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(BUCKETS)
            for chunk in slices(texts):
                ngrams = _Ngrams(texts[chunk])
                occurrences = np.repeat(np.bincount(ngrams.kinds), ngrams.sizes)
                counts += np.bincount(ngrams.buckets, occurrences, BUCKETS)
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(seen)), "bucket": seen, "n": counts[seen]}
            )


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    weights, confidence = np.zeros((2, len(texts), len(labels)))
    has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    if model.languages and has_letter.any():
        likelihoods, n_segments = _segment_likelihoods(model, texts.filter(has_letter))
        weights[has_letter, :-1] = _select_mixture(likelihoods, n_segments, penalty).T
        posteriors = likelihoods / likelihoods.sum(axis=0)
        confidence[has_letter, :-1] = (_sum_runs(posteriors, n_segments) / n_segments).T

    ranked = np.argsort(-weights, axis=1, kind="stable")
    ranked_weights = np.take_along_axis(weights, ranked, axis=1)
    is_detected = ranked_weights > 0
    top_idx = np.where(is_detected[:, 0], ranked[:, 0], len(model.languages))
    detected = struct_array(
        lang=labels.take(ranked[is_detected]), share=ranked_weights[is_detected]
    )
    return struct_array(
        lang_pred=labels.take(top_idx),
        score=confidence[np.arange(len(texts)), top_idx].clip(0, 1),
        languages=list_array(is_detected.sum(axis=1), detected),
    )


def _segment_likelihoods(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-segment likelihood matrix and the segment count of each text.

    Likelihoods are relative to each segment's most likely language.
    """
    ngrams = _Ngrams(texts)
    n_segments = -(-ngrams.words.counts // SEGMENT_WORDS)
    starts = np.repeat(
        ngrams.words.firsts[:-1], n_segments
    ) + SEGMENT_WORDS * concat_ranges(0, n_segments)
    word_logliks = (
        _sum_runs(row[ngrams.buckets], ngrams.sizes) for row in model.log_probabilities
    )
    logliks = np.array(
        [np.add.reduceat(row[ngrams.kinds], starts) for row in word_logliks]
    )
    # Correct for overlapping n-grams, which count every byte sum(NGRAM_ORDERS) times.
    logliks = (logliks - logliks.max(axis=0)) / sum(NGRAM_ORDERS)
    return np.exp(logliks.clip(min=_MIN_LOG_LIKELIHOOD), dtype=np.float64), n_segments


def _select_mixture(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily add or remove one language per text until no penalised score improves.

    Assigning each segment its best language gives an upper bound on any mixture's likelihood, which
    prunes most candidate sets without fitting them.
    """
    cost = penalty * np.log1p(n_segments)
    mono_logliks = _sum_runs(np.log(likelihoods), n_segments)
    weights = np.eye(len(likelihoods))[:, mono_logliks.argmax(axis=0)]
    best = mono_logliks.max(axis=0) - cost
    is_active = mono_logliks.max(axis=0) < -cost
    while is_active.any():
        text_idx = np.flatnonzero(is_active)
        selected = weights[:, is_active] > 0
        active_likelihoods, active_sizes = _select_texts(
            likelihoods, n_segments, is_active
        )
        is_active = np.zeros(len(n_segments), bool)
        for toggled in np.eye(len(likelihoods), dtype=bool):
            trial = selected ^ toggled[:, None]
            used = trial.any(axis=1)
            trial_cost = trial.sum(axis=0) * cost[text_idx]
            allowed = np.repeat(trial[used], active_sizes, axis=1)
            upper_bounds = active_likelihoods[used].max(
                axis=0, where=allowed, initial=np.finfo(float).tiny
            )
            threshold = best[text_idx] + trial_cost + EM_TOLERANCE * active_sizes
            if (
                viable := _sum_runs(np.log(upper_bounds), active_sizes) > threshold
            ).any():
                fitted = np.zeros(trial.shape)
                logliks = np.full(len(text_idx), -np.inf)
                fitted[np.ix_(used, viable)], logliks[viable] = _fit_mixture(
                    *_select_texts(active_likelihoods[used], active_sizes, viable),
                    trial[np.ix_(used, viable)],
                )
                improved = logliks > threshold
                weights[:, text_idx[improved]], best[text_idx[improved]] = (
                    fitted[:, improved],
                    (logliks - trial_cost)[improved],
                )
                is_active[text_idx[improved]] = True
    return weights


def _fit_mixture(
    likelihoods: np.ndarray, n_segments: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's ``allowed`` languages and return the weights and log-likelihoods.

    Each iteration multiplies every weight by a factor. The log-likelihood is concave, so the
    largest factor bounds the remaining gain. Each text converges independently of its batch.
    """
    weights = allowed / allowed.sum(axis=0)
    logliks = np.zeros(len(n_segments))
    text_idx = np.arange(len(n_segments))
    while len(text_idx):
        marginal = (
            likelihoods * np.repeat(weights[:, text_idx], n_segments, axis=1)
        ).sum(axis=0)
        factors = (
            _sum_runs(likelihoods / marginal, n_segments)
            / n_segments
            * allowed[:, text_idx]
        )
        weights[:, text_idx] *= factors
        if not (is_active := factors.max(axis=0) > 1 + EM_TOLERANCE).all():
            logliks[text_idx] = _sum_runs(np.log(marginal), n_segments)
            text_idx, (likelihoods, n_segments) = text_idx[is_active], _select_texts(
                likelihoods, n_segments, is_active
            )
    return weights, logliks


def _select_texts(
    likelihoods: np.ndarray, n_segments: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return likelihoods[:, np.repeat(mask, n_segments)], n_segments[mask]


def _sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the last axis. All ``sizes`` must be positive."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=-1)
