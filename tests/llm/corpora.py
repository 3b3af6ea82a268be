"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TEXT, _LONG = pa.string(), pa.int64()
TABLE_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT}
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "embeddings": pa.schema(
        {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "12 + 3 = 15!",
    "nul\0inside and\N{NO-BREAK SPACE}other\N{LINE SEPARATOR}spaces\x85here",
    "Ünïcödé ÜNÏCÖDÉ İstanbul ΣΟΦΟΣ 日本語の文 🎁🎁 cafe\N{COMBINING ACUTE ACCENT}",
    "it's <|endoftext|> they'll've x<|startoftext|>y ...?!",
    "same line\n\n same line\nsame line\r\n \n \nsame line\n# a*b $1 50% &c |<>",
    "x" * 3000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.5],
    *(
        [0.5] * 7 + [value]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ),
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, n_words: int, letters: str = "aeioubcdlmnrst") -> str:
    """Generate sentences of random words. Texts from different seeds share no passages."""
    rng = Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced by new tokens."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def _to_arrow_table(rows: Iterable[Sequence], name: str) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows], TABLE_SCHEMAS[name]
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, name))


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), name), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "a.b c"]}
    )
