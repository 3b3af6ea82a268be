"""Predefined corpus jobs, each applying one operator to a full table in a dataset folder."""

from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import warc
from footfall.llm.corpus import is_held_out, read_table
from footfall.llm.decontamination import find_contamination
from footfall.llm.html_extraction import extract_articles
from footfall.llm.jaccard_join import group_documents
from footfall.llm.language_id import train_language_model, with_languages
from footfall.llm.packing import pack
from footfall.llm.quality_classifier import train_neighbour_model, with_quality_score
from footfall.llm.quality_rules import evaluate_documents
from footfall.llm.sharding import assign_shards
from footfall.llm.substring_dedup import remove_repeats
from footfall.llm.tasks import corpus_job
from footfall.llm.text_statistics import word_list
from footfall.llm.token_counts import total_tokens, with_prefix_tokens
from footfall.llm.tokenizer import tokenizer_file
from footfall.llm.vector_codes import train_codebooks, with_codes
from footfall.llm.vectors import quantize_embeddings, filter_valid_vectors
from footfall.llm.warc_records import (
    page_records,
    payload_digest,
    record_pages,
    resolve_revisits,
)
from footfall.llm.whitening import fit_whitening, identity_error, with_whitened
from footfall.operators.joins import lookup
from footfall.sources.scratch import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    create_temporary_folder,
)

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
N_SHARDS = 24
MIN_QUALITY = 0.7
_LENGTH_FIELD_BYTES = 8


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


@corpus_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return with_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


@corpus_job
def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC archives, read them back and return the record metadata."""
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope():
        records = page_records(read_table(spark, data_dir, "pages"), datetime.now(UTC))
        results = warc.normalise(
            warc.write_monolithic(records, create_temporary_folder(spark)), folder
        )
        if failure := results.dropna(subset="error").first():
            raise warc.ArchiveError(f"{failure.path}: {failure.error}")

    digests = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": payload_digest("payload"),
    }
    pages = record_pages(warc.read_records(warc.read_index(spark, folder), folder))
    pages = materialize(pages.withColumns(digests).drop("url", "payload"))
    return resolve_revisits(pages, *digests).select(
        "page_id", *digests, "record_type", "refers_to"
    )


@corpus_job
def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with balanced row counts, stratified by source."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(_text_bytes()).cast("long") + _LENGTH_FIELD_BYTES).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
    )
    return assign_shards(digests, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


@corpus_job
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding the model's context window."""
    docs = with_prefix_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY)
    )
    return docs.select(
        "doc_id",
        F.length(_text_bytes()).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
    )


@corpus_job
def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and flag outliers within each language and source."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


@corpus_job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_neighbour_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return with_quality_score(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


@corpus_job
def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, stripping boilerplate and markup."""
    return extract_articles(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


@corpus_job
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, tokenizer_file(VOCABULARY), END_ID, CONTEXT_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


@corpus_job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 85% of their four-word shingles."""
    grouped = group_documents(
        read_table(spark, data_dir, "documents"), width=4, min_percent=85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "is_linked")


@corpus_job
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


@corpus_job
def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid embeddings to steps of 1/256 and return their first four whitened components.

    The model is fitted on the ``n`` distinct vectors. ``deviation`` is the exact squared distance
    from their mean multiplied by ``n**2``, or null if that overflows a 64-bit integer.
    """
    df = quantize_embeddings(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings")), 256
    )
    with scratch_scope():
        distinct_vectors = materialize(df.select("embedding").distinct())
        model = fit_whitening(distinct_vectors, components=4)
        error = identity_error(distinct_vectors, model)

    n = F.lit(model.moments.n).cast("long")
    sums = F.lit(model.moments.sums).cast("array<long>")
    centered = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        centered,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    components = F.posexplode_outer("whitened").alias("axis", "whitened")
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        with_whitened(df, model)
        .withColumn("deviation", deviation)
        .select("vec_id", "deviation", components)
        .dropna(subset="axis")
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "axis").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


@corpus_job
def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize valid embeddings to steps of 1/1024 and return their four-byte codes and errors."""
    df = quantize_embeddings(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings")), 1024
    )
    codebooks = train_codebooks(df, n_parts=4, size=256, iterations=4)
    serialized_codebooks = ",".join(
        str(value) for part in codebooks.parts() for value in part.flat
    )

    encoded = materialize(
        with_codes(df, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup(encoded, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


@corpus_job
def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and summarize the remaining text."""
    docs = remove_repeats(read_table(spark, data_dir, "documents"), min_words=50)
    return docs.withColumn("words", word_list("text")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
    ),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS text
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
    ),
    repeats AS (
        SELECT *, text IS NOT NULL AND min(doc_id) OVER (PARTITION BY text) < doc_id AS repeated
        FROM windows
    ),
    judged AS (
        SELECT *,
            bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
"""
