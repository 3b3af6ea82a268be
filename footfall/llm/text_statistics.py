"""Text statistics as column expressions that run in roughly linear time in the text length."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_WORDS = 8

_SPACE = r"\x20\x09-\x0D"
_OTHER_SPACES = "\t\n\v\f\r"
_SYMBOL = r"[#*$%&|<>]"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text; all are 0 for null or empty text.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    # Most characters are in none of the counted classes, so strip them up front in a single pass.
    stripped = F.regexp_replace(text, "[a-z ]+", "")

    def build_counts(words: Column, chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(chars, F.lit(_SYMBOL)),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _let(_window_hashes(words), _count_repeated_words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(chars, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(
                chars, F.lit(rf"[^\p{{L}}\p{{M}}{_SPACE}]")
            ),
        }
        return F.struct(*(n.cast("long").alias(name) for name, n in counts.items()))

    return _let(
        word_list(text),
        lambda words: _let(stripped, lambda chars: build_counts(words, chars)),
    )


def word_list(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    text = F.coalesce(text, F.lit(""))
    # Splitting on a single literal character is much faster than on a regex character class.
    normalized = reduce(
        lambda acc, c: F.replace(acc, F.lit(c), F.lit(" ")), _OTHER_SPACES, text
    )
    return F.array_remove(F.split(normalized, " "), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or its nested lambdas reference it."""
    return F.transform(F.array(value), body)[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _zip_with_lead(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions later, or with null past the end."""
    return _let(
        values,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), combine),
    )


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window by combining the hashes of its halves."""
    hashes = words
    for level in range(WINDOW_WORDS.bit_length() - 1):
        hashes = _zip_with_lead(
            hashes, 2**level, lambda left, right: F.xxhash64(left, right)
        )
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Each duplicate window counts only the words before the
    next one starts, so overlaps are not counted twice.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_windows, i + step)["hash"] for step in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return F.filter(sorted_windows, is_duplicate)["start"]

    indexed = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    starts = F.sort_array(_let(F.sort_array(indexed), find_duplicate_starts))
    lengths = _zip_with_lead(
        starts, 1, lambda pos, next_pos: F.least(next_pos - pos, F.lit(WINDOW_WORDS))
    )
    total = F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)
    return F.when(_count_duplicates(windows) > 0, total).otherwise(0)
