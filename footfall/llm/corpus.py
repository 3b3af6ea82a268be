"""Text corpus tables and helpers shared by the corpus operators.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import broadcast_if_small
from footfall.sources.scratch import materialize

_KEY_ROW_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 25% holdout split. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2)


def draw(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) derived from the seed and keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id`` but different text."""
    return F.xxhash64("text").alias("text_hash")


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = f"fields_{uuid4().hex}"
    with_struct = df.withColumn(temp_name, struct_col)
    field_cols = {
        field: F.col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(field_cols).drop(temp_name)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns packed by ``pack_row``, followed by ``extra_cols``."""
    packed_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in packed_cols), *extra_cols
    )


def semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that match ``keys`` on ``doc_id`` and ``text_hash``."""
    return _join_on_keys(docs, keys, "left_semi")


def anti_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that do not match ``keys`` on ``doc_id`` and ``text_hash``."""
    return _join_on_keys(docs, keys, "left_anti")


def deduplicate_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate the rows listed in ``members``, keeping one row per ``is_first`` document."""
    key_counts = members.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_docs = anti_join_docs(docs, duplicate_keys)
    repeated_first_keys = duplicate_keys.where("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_docs(docs, repeated_first_keys).dropDuplicates(["doc_id", "text"])
    )


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on id and text hash, shuffling texts only if there are too many keys to broadcast."""
    keys = materialize(keys.select("doc_id", "text_hash"))
    keys = broadcast_if_small(keys, keys.count(), _KEY_ROW_BYTES)
    same_text = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)
