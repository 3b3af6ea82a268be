"""Tests for percentiles, ranks, histograms and row numbers."""

from bisect import bisect_left, bisect_right
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.histograms import histogram
from footfall.operators.percentiles import Percentile, with_mean_rank, median, summarize
from footfall.operators.ranking import number_rows
from footfall.sources.literals import create_single_column_df, create_literal_df
from footfall.sources.scratch import materialize
from tests.support import assert_rows, collect_sorted_rows

FRACTIONS = (0.0, 0.1, 0.5, 0.9, 0.99, 1.0)


@pytest.fixture(scope="module")
def samples():
    rng = Random(3)
    return {
        "one value": [5],
        "far apart": [-(2**50), 2**50],
        "bucket edges": [
            n * 2**20 + offset for n in range(-3, 4) for offset in (-1, 0, 1)
        ],
        "mostly zero": [0] * 700 + [rng.randrange(10**9) for _ in range(300)],
        "one bucket": [rng.randrange(1000) for _ in range(500)],
        None: [rng.randrange(-(10**13), 10**13) for _ in range(1000)],
    }


def test_percentiles_are_exact(spark, samples):
    rows = [
        (group, value) for group, values in samples.items() for value in [*values, None]
    ]
    summary = summarize(
        create_literal_df(spark, rows, "sample string, value bigint"),
        by=["sample"],
        percentiles={f"p{n}": Percentile("value", p) for n, p in enumerate(FRACTIONS)},
        totals={"rows": F.lit(1)},
    )
    expected = [
        (group, len(values) + 1, *np.quantile(values, FRACTIONS).tolist())
        for group, values in samples.items()
    ]
    assert_rows(summary, expected)


def test_summarize_handles_multiple_columns_and_includes_empty_groups(spark):
    rows = [("x", 1, None), ("x", 2, 10), ("y", None, None)]
    summary = summarize(
        create_literal_df(spark, rows, "name string, a int, b int"),
        by=["name"],
        percentiles={"median_a": median("a"), "median_b": median("b")},
        totals={"rows": F.lit(1)},
        groups=create_single_column_df(spark, "xz", "name string"),
    )
    assert collect_sorted_rows(summary) == [
        ("x", 2, 1.5, 10.0),
        ("y", 1, None, None),
        ("z", 0, None, None),
    ]


def test_tied_values_share_their_mean_rank(spark, samples):
    values = sorted(value for sample in samples.values() for value in sample)
    counts = (
        create_single_column_df(spark, values, "value bigint").groupBy("value").count()
    )
    expected = {
        (v, (bisect_left(values, v) + 1 + bisect_right(values, v)) / 2) for v in values
    }
    assert_rows(with_mean_rank(counts, "value", "count").drop("count"), expected)


def test_bins_include_lower_bound_and_last_bin_includes_upper_bound(spark):
    expected_bins = {
        0: 0,
        19_999_999: 0,
        20_000_000: 1,
        980_000_000: 49,
        1_960_000_000: 98,
    }
    expected_bins |= {2_020_000_000: 101, 2_400_000_000: 119}
    values = create_single_column_df(
        spark, [*expected_bins, -1, 2_400_000_001, 2**62, None], "us bigint"
    )
    result = histogram(values, "us", groups=values)
    assert (
        dict(collect_sorted_rows(result.where("n > 0"), "us", "bin")) == expected_bins
    )


def test_share_denominator_includes_out_of_range_values(spark):
    values = create_single_column_df(spark, [0, 0, 60_000_000, 10**12], "us bigint")
    result = histogram(values, "us", bins=2, max_minutes=1)
    assert collect_sorted_rows(result) == [
        (0, 0.0, 0.5, 2, 0.5),
        (1, 0.5, 1.0, 1, 0.25),
    ]


def test_number_rows_handles_skewed_keys_and_duplicates(spark):
    rng = Random(4)
    keys = [5] * 650 + [rng.randrange(40) for _ in range(250)]
    rows = [(key, rng.randrange(500)) for key in keys] + [(5, 250)] * 700
    rng.shuffle(rows)
    multi_file_df = materialize(
        create_literal_df(spark, rows, "key int, value int").repartition(8)
    )
    numbered_df = number_rows(multi_file_df, ["key", "value"])

    sorted_rows = sorted(rows)
    assert [tuple(row) for row in numbered_df.collect()] == [
        (index + 1, index + 1 - bisect_left(sorted_rows, (key,)), key, value)
        for index, (key, value) in enumerate(sorted_rows)
    ]
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                numbered_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 400
    )
