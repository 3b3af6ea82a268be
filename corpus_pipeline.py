"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the dataset directory containing
the ``labels`` and ``benchmark`` tables. Every stage but the last is a filter that returns a subset
of its input rows unchanged, including any extra columns. Empty input produces empty output.
Texts are never truncated for evaluation, and rows are not dropped for having a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import is_held_out, read_table, unpack_row, pack_row
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.packing import pack
from footfall.llm.quality_classifier import train_neighbour_model, with_quality_score
from footfall.llm.quality_rules import drop_outliers
from footfall.llm.queries import CONTEXT_TOKENS, END_ID, MIN_QUALITY, VOCABULARY
from footfall.llm.tasks import corpus_job
from footfall.llm.tokenizer import tokenizer_file
from footfall.sources.scratch import materialized

# Tokens taken from a source at a time, so that most documents span only one or two chunks.
PACKING_GRANULARITY = 512


@corpus_job
def keep_well_rated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbour quality score or with no words.

    Scores equal to the threshold pass. If there are no training labels, all documents are kept.
    """
    model = train_neighbour_model(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out())
    )
    if len(model.labels) == 0:
        return docs
    scored = with_quality_score(docs.select(pack_row(), "text"), model)
    return unpack_row(scored.where(F.col("score") >= MIN_QUALITY))


@corpus_job
def keep_usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source.

    Distances equal to the threshold pass. Duplicate rows count once in the baseline statistics
    and are kept or dropped together.
    """
    return drop_outliers(docs)


@corpus_job
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the lowest-id row."""
    return drop_near_duplicates(docs, width=5, min_percent=80)


@corpus_job
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    There is no ranking, so no tie-breaking is needed. Null texts are kept, and duplicate rows are
    kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks of token ids and pack them into sequences that mix sources.

    A null text yields only the end token, a null source gets its own queue, and null ids are
    passed through. Duplicate rows are packed separately.
    """
    chunks = pack(
        docs,
        tokenizer_file(VOCABULARY),
        END_ID,
        CONTEXT_TOKENS,
        grain=PACKING_GRANULARITY,
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_well_rated),
    ("quality_rules", keep_usual),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared folder."""
    run_stage = materialized(lambda docs, stage: stage(spark, docs, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
