"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from math import sqrt

from footfall.operators.customers import sample_customers
from footfall.plans import estimates
from footfall.plans.orders import sessions_before_first_order
from footfall.plans.sessions import session_durations
from tests import brute_force
from tests.support import read_table, collect_sorted_rows


def is_percentile(estimate, values, quantile):
    n_below = sum(value < estimate for value in values)
    n_above = sum(value > estimate for value in values)
    return n_below <= (quantile + 0.001) * len(values) and n_above <= (
        1.001 - quantile
    ) * len(values)


def get_week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def test_approximate_order_metrics(spark, data_dir):
    sessions = sessions_before_first_order(spark, data_dir).collect()
    visit_counts = list(Counter(session.customer_id for session in sessions).values())
    ((*counts, median_visits, median_minutes),) = collect_sorted_rows(
        estimates.approx_order_metrics(spark, data_dir)
    )
    assert counts == [len(visit_counts), len(sessions)]
    assert (median_visits is None) == (median_minutes is None) == (not sessions)
    assert is_percentile(median_visits, visit_counts, 0.5)
    assert is_percentile(
        median_minutes, [session.duration_minutes for session in sessions], 0.5
    )


def test_approximate_gap_quantiles(spark, data_dir):
    gaps = defaultdict(list)
    for timeline in brute_force.load_customer_timelines(data_dir).values():
        for earlier, later in pairwise(row["timestamp"] for row in timeline):
            gaps[get_week_start(later)].append((later - earlier).total_seconds())
    rows = collect_sorted_rows(estimates.approx_gap_quantiles(spark, data_dir))
    percentiles = (25, 50, 75, 90, 95, 99)
    assert [row[:3] for row in rows] == [
        (week, percentile, len(gaps[week]))
        for week in sorted(gaps)
        for percentile in percentiles
    ]
    for week, percentile, _, seconds in rows:
        assert is_percentile(seconds, gaps[week], percentile / 100)


def test_approximate_distinct_visitors(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_table(data_dir, "shop_events"):
        if time := row["timestamp"]:
            starts = {
                "day": time.date(),
                "week": get_week_start(time),
                "month": time.date().replace(day=1),
            }
            for period in starts.items():
                rows_by_period[period].append(row)
    result = collect_sorted_rows(estimates.approx_distinct_visitors(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(rows)) for key, rows in rows_by_period.items()
    )
    for grain, start, _, *approx_counts in result:
        identity_columns = (("ip", "user_agent"), ("customer_id",))
        for estimate, columns in zip(approx_counts, identity_columns, strict=True):
            distinct_identities = {
                tuple(row[name] for name in columns)
                for row in rows_by_period[grain, start]
            }
            exact = sum(None not in identity for identity in distinct_identities)
            assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_hitters(spark, data_dir):
    events = read_table(data_dir, "shop_events")
    result = collect_sorted_rows(estimates.approx_heavy_hitters(spark, data_dir))
    for field in ("customer_id", "ip", "page", "referrer", "query"):
        exact = Counter(str(row[field]) for row in events if row[field] is not None)
        heavy_hitters = {
            item: counts for name, item, *counts in result if name == field
        }
        assert {item for item, n in exact.items() if n >= 0.01 * exact.total()} <= set(
            heavy_hitters
        )
        for item, (estimate, total) in heavy_hitters.items():
            assert total == exact.total()
            assert exact[item] >= 0.005 * total
            assert abs(estimate - exact[item]) <= 0.001 * total


def test_sampled_customers_keep_all_their_sessions(spark, data_dir):
    sample = collect_sorted_rows(estimates.sample_customer_sessions(spark, data_dir))
    all_sessions = collect_sorted_rows(
        session_durations(spark, data_dir).drop("duration_minutes")
    )
    sampled_ids, all_ids = ({row[0] for row in rows} for rows in (sample, all_sessions))
    assert sample == [row for row in all_sessions if row[0] in sampled_ids]
    assert abs(len(sampled_ids) - len(all_ids) / 10) <= 1.2 * sqrt(len(all_ids)) + 1


def test_sampling_depends_only_on_id_and_seed(spark):
    def collect_sample(n_customers, **options):
        return set(
            collect_sorted_rows(
                sample_customers(
                    spark.range(n_customers).toDF("customer_id"), **options
                )
            )
        )

    sample = collect_sample(1000, fraction=0.1)
    assert sample == {
        row for row in collect_sample(3000, fraction=0.1) if row[0] < 1000
    }
    assert sample < collect_sample(1000, fraction=0.2)
    assert sample != collect_sample(1000, fraction=0.1, seed=1)
