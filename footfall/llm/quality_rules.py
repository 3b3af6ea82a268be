"""Filter out texts whose statistics are outliers for their language and source.

Two fixed rules are applied first. Texts that pass are converted to feature vectors of transformed
statistics and scored by their Mahalanobis distance from a robust estimate of the distribution.
Everything runs in the JVM, and texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import text_hash, anti_join_docs
from footfall.llm.covariance import robust_estimates, shrink_estimate, with_distance
from footfall.llm.text_statistics import text_statistics
from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize, materialized

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Noise floor per feature: how much it varies among good texts even in the most uniform source.
NOISE = {
    "word_length": 0.03,
    "symbols": 0.02,
    "capitals": 0.03,
    "non_letters": 0.05,
    "variety": 0.01,
}


def evaluate_documents(
    docs: DataFrame,
    max_distance: float = 10.0,
    support: float = 0.6,
    half_trust: float = 10,
) -> DataFrame:
    """Return the ``text_statistics`` and quality check results for each row of ``docs``.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    repeated words. The rest get a ``distance`` and are ``kept`` if it is at most ``max_distance``.

    Each text is compared with its ``lang`` and ``source`` cohort, treating null as a regular value.
    The cohort estimate is shrunk towards the language estimate, which is in turn shrunk towards
    the corpus estimate. An estimate from ``n`` texts has weight ``n**2`` against ``half_trust**2``
    for its parent. Every text can therefore be scored, and the baseline varies smoothly with
    cohort size. Duplicate texts and rows count once in an estimate.

    The output contains the columns named here plus ``doc_id`` and ``text_hash``. Other input
    columns are ignored, and empty input returns no rows.
    """
    keys = ["doc_id", "text_hash", "lang", "source"]
    counts = text_statistics("text").alias("counts")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats = (
        materialize(docs.select("doc_id", text_hash(), "lang", "source", counts))
        .select(*keys, "counts.*")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("point", F.when(~F.col("base_failed"), _feature_vector()))
    )

    cohort_keys = {
        "cohort": _cohort_key("lang", "source"),
        "language": _cohort_key("lang"),
    }
    stats = stats.withColumns(cohort_keys)
    texts = (
        stats.where(~F.col("base_failed"))
        .select("text_hash", *cohort_keys, "point")
        .distinct()
    )
    estimates = _fit_cohort_estimates(
        materialize(texts.drop("text_hash")), support, half_trust
    )
    return (
        with_distance(stats, estimates, estimates.count(), len(NOISE), "left")
        .select(*stats.columns, F.sqrt("squared_distance").alias("distance"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
        .drop(*cohort_keys, "point")
    )


def drop_outliers(docs: DataFrame, **options: float) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``.

    Rows with the same id and text are kept or dropped together.
    """
    return anti_join_docs(
        docs, evaluate_documents(docs, **options).where(~F.col("kept"))
    )


@materialized
def _fit_cohort_estimates(
    texts: DataFrame, support: float, half_trust: float
) -> DataFrame:
    """Fit an ``estimate`` per ``cohort``, shrunk towards the language and corpus estimates."""
    levels = F.explode(F.array("cohort", "language", _cohort_key())).alias("cohort")
    estimates = robust_estimates(
        texts.select(levels, "point"), list(NOISE.values()), support
    )
    weight = 1 / (1 + F.pow(half_trust / F.col("n"), 2))
    shrunk_estimate = shrink_estimate(F.col("estimate"), F.col("parent"), weight)

    corpus_estimate = (
        estimates.where(F.col("cohort") == _cohort_key()).select("estimate").scalar()
    )
    cohort_languages = materialize(texts.select("cohort", "language").distinct())
    languages = cohort_languages.select(F.col("language").alias("cohort")).distinct()
    parents = languages.join(estimates, "cohort").withColumn("parent", corpus_estimate)
    parents = parents.select(
        F.col("cohort").alias("language"), shrunk_estimate.alias("parent")
    )
    cohorts = lookup(cohort_languages.join(estimates, "cohort"), parents, ["language"])
    return cohorts.select("cohort", shrunk_estimate.alias("estimate"))


def _cohort_key(*columns: str) -> Column:
    values = (F.col(name).cast("string") for name in columns)
    return F.xxhash64(F.to_json(F.array(F.lit(""), *values)))


def _feature_vector() -> Column:
    """Build the feature vector from the text statistics.

    Log and square root transforms make the skewed ratios roughly normal and comparable across
    text lengths.
    """
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    features = {
        "word_length": F.log(n_chars / n_words),
        "symbols": F.sqrt(F.col("n_symbols") / n_chars),
        "capitals": F.sqrt(F.col("n_capitals") / n_chars),
        "non_letters": F.sqrt(F.col("n_non_letters") / n_chars),
        "variety": F.log("n_distinct_words") / F.log(n_words),
    }
    return F.array(*(features[name] for name in NOISE))
