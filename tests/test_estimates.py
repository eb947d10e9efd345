"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from bankmart.bank import Bank
from bankmart.definitions import get_definition_sql
from bankmart.fraud import jobs as fraud_jobs
from bankmart.fraud.review import REVIEW_RATE, sample_for_review
from bankmart.quality import jobs as quality_jobs
from bankmart.reports import jobs
from bankmart.reports.estimates import busiest_accounts
from bankmart.schemas import FEEDS, LINE_ARCHIVES
from tests.support import connect, read_export, collect_tuples


@pytest.fixture(params=["large", "awkward"])
def export(request, data_root, awkward_export):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_export


def query_exact(export: str, query: str) -> list[tuple]:
    ctes = ", ".join(
        f"{name} AS ({get_definition_sql(name)})"
        for name in ("successes", "load_dim_date")
    )
    return connect(export).sql(f"WITH {ctes} {query}").fetchall()


def assert_close_counts(estimated_rows: list[tuple], exact_rows: list[tuple]) -> None:
    """Assert that the last column is within 5% or 2 of the exact count and all other columns are equal."""
    estimates = {row[:-1]: row[-1] for row in estimated_rows}
    assert len(estimated_rows) == len(exact_rows)
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


def test_approx_active_customers(spark, export):
    query = """
        SELECT date_trunc('month', transaction_date)::DATE, channel_id, count(*), count(DISTINCT customer_id)
        FROM successes WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL"""
    assert_close_counts(
        collect_tuples(jobs.approx_active_customers(spark, export)),
        query_exact(export, query),
    )


def test_approx_rolling_active_accounts(spark, export):
    query = """
        SELECT full_date, count(account_id), count(DISTINCT account_id)
        FROM (SELECT DISTINCT full_date FROM load_dim_date WHERE full_date IS NOT NULL)
        LEFT JOIN successes ON transaction_date BETWEEN full_date - 29 AND full_date GROUP BY ALL"""
    assert_close_counts(
        collect_tuples(jobs.approx_rolling_active_accounts(spark, export)),
        query_exact(export, query),
    )


def test_approx_column_profile(spark, export):
    exact_rows = []
    for table in (FEEDS[feed] for feed in LINE_ARCHIVES):
        rows = read_export(export, table)
        for name, sql_type in table.columns.items():
            values = [row[name] for row in rows if row[name] is not None]
            max_length = (
                max(map(len, values), default=None) if sql_type == "string" else None
            )
            exact_rows.append(
                (
                    table.name,
                    name,
                    len(rows),
                    len(rows) - len(values),
                    max_length,
                    len(set(values)),
                )
            )
    assert_close_counts(
        collect_tuples(quality_jobs.approx_column_profile(spark, export)), exact_rows
    )


def test_approx_quantiles_are_input_values_within_rank_error(spark, export):
    query = """
        SELECT transaction_type, channel_id, list(amount ORDER BY amount)
        FROM successes WHERE amount IS NOT NULL GROUP BY ALL"""
    groups = {
        (tx_type, channel): amounts
        for tx_type, channel, amounts in query_exact(export, query)
    }
    for tx_type, channel, row_count, *estimates in collect_tuples(
        jobs.approx_amount_quantiles(spark, export)
    ):
        amounts = groups.pop((tx_type, channel))
        assert row_count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * row_count) <= 0.001 * row_count + 1
                for rank in ranks
            )
    assert not groups


def assert_busiest(estimates: dict[int, int], exact_counts: Counter) -> None:
    total_count = exact_counts.total()
    assert {
        account
        for account, count in exact_counts.items()
        if count > 0.002 * total_count
    } <= estimates.keys()
    for account, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[account])
            <= 0.001 * total_count
            <= exact_counts[account]
        )


def test_approx_busiest_accounts(spark, export):
    exact_rows = query_exact(
        export,
        "SELECT account_id, count(account_id) FROM stg_transactions GROUP BY ALL",
    )
    assert_busiest(
        dict(collect_tuples(jobs.approx_busiest_accounts(spark, export))),
        Counter(dict(exact_rows)),
    )


def test_finds_heavy_hitters_near_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    # Account n has 2n + 1 postings for n <= 499; every other account has one.
    postings_df = (
        spark.range(400_000)
        .selectExpr("if(id < 250000, floor(sqrt(id)), id) AS account_id")
        .repartition(5)
    )
    estimates = dict(collect_tuples(busiest_accounts(postings_df)))
    assert len(estimates) >= 100
    assert_busiest(
        estimates, Counter(account for (account,) in collect_tuples(postings_df))
    )


def test_review_sample_is_uniform_across_channels_and_ids(spark, export):
    sampled_ids = [
        row[0] for row in collect_tuples(fraud_jobs.fraud_review_sample(spark, export))
    ]
    strata_query = """
        SELECT list(transaction_id) FROM (SELECT *, ntile(10) OVER (ORDER BY transaction_id) AS tenth FROM successes)
        GROUP BY GROUPING SETS ((), (channel_id), (tenth)) ORDER BY count(*) DESC"""
    strata = [set(ids) for (ids,) in query_exact(export, strata_query)]
    assert len(strata[0].intersection(sampled_ids)) == len(sampled_ids)
    for ids in strata:
        expected = REVIEW_RATE * len(ids)
        assert abs(len(ids.intersection(sampled_ids)) - expected) <= 3 + 5 * math.sqrt(
            expected
        )


def test_sampling_depends_only_on_seed_and_id(spark, sample_export):
    transactions_df = Bank(spark, sample_export).transactions

    def get_sampled_ids(df, **options):
        return {
            key
            for (key,) in collect_tuples(
                sample_for_review(df, **options).select("transaction_id")
            )
        }

    baseline_ids = get_sampled_ids(transactions_df)
    repartitioned_subset_df = transactions_df.repartition(5).filter(
        "transaction_id > 9000"
    )
    assert get_sampled_ids(repartitioned_subset_df) == {
        key for key in baseline_ids if key > 9000
    }
    assert get_sampled_ids(transactions_df, seed=43) != baseline_ids
