"""Tests for what unordered row comparisons miss: sort order, and business rules verified with hand-computed cases."""

from datetime import date
from decimal import Decimal

from bankmart.bank import Bank
from bankmart.definitions import get_definition_sql
from bankmart.plans.dashboard import (
    find_referenced_columns,
    dataset_statements,
    refresh_datasets,
)
from bankmart.reports import jobs
from bankmart.schemas import FACT
from bankmart.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    connect,
    posting,
    collect_tuples,
    write_export,
)


def test_report_sort_order_matches_reference_sql(spark, awkward_export):
    order_columns = {
        "daily_transactions": "full_date",
        "top_customers": "customer_id",
        "branch_performance": "tx_value",
        "channel_usage": "week_of_year",
        "product_performance": "tx_value",
        "fraud_watchlist": "transaction_code",
        "repeated_failures": "failed_count",
    }
    for name, column in order_columns.items():
        expected = (
            connect(awkward_export).sql(get_definition_sql(name)).to_arrow_table()
        )
        assert (
            getattr(jobs, name)(spark, awkward_export).toArrow()[column].to_pylist()
            == expected[column].to_pylist()
        )


def test_watchlist_threshold_is_exclusive_and_unscored_fraud_sorts_first(
    spark, tmp_path
):
    labels = {
        1: ("false", "0.7"),
        2: ("false", "0.7001"),
        3: ("TRUE", None),
        4: ("true", "0.1"),
        5: ("yes", None),
    }
    export = write_export(
        tmp_path,
        stg_transactions=[posting(key, transaction_code=str(key)) for key in labels],
        stg_fraud_labels=[
            {"transaction_id": key, "is_fraud": flag, "fraud_score": score}
            for key, (flag, score) in labels.items()
        ],
        stg_customers=[{"customer_id": 1}],
        stg_channels=[{"channel_id": 1}],
    )
    assert [row[0] for row in collect_tuples(jobs.fraud_watchlist(spark, export))] == [
        "3",
        "2",
        "4",
    ]


def test_top_customers_excludes_unknown_customers_and_sorts_null_turnover_first(
    spark, tmp_path
):
    export = write_export(
        tmp_path,
        stg_transactions=[
            posting(key, customer_id=key, amount=key or None) for key in range(30)
        ],
        stg_customers=[{"customer_id": key} for key in range(25)],
    )
    assert [row[0] for row in collect_tuples(jobs.top_customers(spark, export))] == [
        0,
        *range(24, 5, -1),
    ]


def test_daily_balances_include_opening_balance_and_are_forward_filled(spark, tmp_path):
    seconds_per_day = 86_400
    export = write_export(
        tmp_path,
        stg_transactions=[
            posting(1, -9 * seconds_per_day, balance_after=10),
            posting(3, seconds_per_day, account_id=2, balance_after=5),
            posting(2, seconds_per_day, account_id=2, balance_after=99),
            posting(4, 2 * seconds_per_day, balance_after=20),
        ],
        stg_accounts=[{"account_id": 1}, {"account_id": 2}],
        stg_dim_date=[
            {"date_id": day, "full_date": f"2024-03-0{day}"} for day in (1, 2, 4)
        ],
    )
    assert sorted(collect_tuples(jobs.product_daily_balances(spark, export))) == [
        (None, date(2024, 3, 1), 1, Decimal(10)),
        (None, date(2024, 3, 2), 2, Decimal(15)),
        (None, date(2024, 3, 4), 2, Decimal(25)),
    ]


def test_account_statements_are_partitioned_by_month(spark, tmp_path):
    export = write_export(
        tmp_path / "export", stg_transactions=[posting(1, -1), posting(2, 0)]
    )
    jobs.account_monthly_statement(spark, export, str(tmp_path / "output"))
    partitions = {
        path.name
        for path in (tmp_path / "output").glob(
            "account_monthly_statement/*/month_start=*"
        )
    }
    assert partitions == {"month_start=2024-02-01", "month_start=2024-03-01"}


def test_refreshed_datasets_match_reports_and_overwrite_previous_output(
    spark, sample_export, awkward_export, tmp_path
):
    for export in (sample_export, awkward_export):
        datasets = refresh_datasets(Bank(spark, export), TableStore(spark, tmp_path))
        assert (
            sorted(datasets) == sorted(path.name for path in tmp_path.iterdir())
            and len(datasets) == 8
        )
        for name, df in datasets.items():
            assert_matches_sql(df, connect(export), get_definition_sql(name))
    assert spark.table(FACT.name).columns == list(FACT.columns)


def test_find_referenced_columns_handles_named_columns_and_wildcards():
    assert find_referenced_columns(
        FACT, ["SELECT count(*), sum(AMOUNT) FROM fact_transaction"]
    ) == ["transaction_id", "amount"]
    assert find_referenced_columns(
        FACT, ["SELECT 1", "SELECT f.* FROM fact_transaction f"]
    ) == list(FACT.columns)
    assert "transaction_at" not in find_referenced_columns(
        FACT, dataset_statements().values()
    )


def make_posting_on_day(transaction_id: int, day: str, **overrides) -> dict:
    return posting(
        transaction_id,
        transaction_date=day,
        transaction_at=f"{day} 12:00:00",
        **overrides,
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark, tmp_path):
    histories = {
        1: [(28, 10), (1, 10), (1, 10)],
        2: [(28, 30)],
        3: [(20, 50)],
        4: [(10, None), (9, None)],
    }
    rows = [
        (customer_id, *entry)
        for customer_id, entries in histories.items()
        for entry in entries
    ]
    export = write_export(
        tmp_path,
        stg_customers=[{"customer_id": key} for key in range(1, 6)],
        stg_transactions=[
            make_posting_on_day(
                key, f"2026-02-{day:02}", customer_id=customer_id, amount=amount
            )
            for key, (customer_id, day, amount) in enumerate(rows)
        ],
    )
    assert sorted(collect_tuples(jobs.customer_rfm(spark, export))) == [
        (1, 0, 3, 30, 3, 4, 2),
        (2, 0, 1, 30, 3, 1, 2),
        (3, 8, 1, 50, 2, 1, 4),
        (4, 18, 2, 0, 1, 3, 1),
    ]


def test_cohort_includes_inactive_customers_and_ignores_months_before_registration(
    spark, tmp_path
):
    activity = [
        (1, "2023-11-30"),
        (1, "2023-12-01"),
        (1, "2023-12-31"),
        (1, "2024-02-01"),
        (2, "2024-02-29"),
    ]
    export = write_export(
        tmp_path,
        stg_customers=[
            {"customer_id": key, "registration_date": "2023-12-15"}
            for key in (1, 2, 3, 4)
        ],
        stg_transactions=[
            make_posting_on_day(key, day, customer_id=customer_id)
            for key, (customer_id, day) in enumerate(activity)
        ],
    )
    december = date(2023, 12, 1)
    assert sorted(collect_tuples(jobs.cohort_retention(spark, export))) == [
        (december, 0, 1, 4, 0.25),
        (december, 2, 2, 4, 0.5),
    ]


def test_channel_migration_requires_consecutive_years_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    activity = [
        (1, 2023, 1),
        (1, 2023, 2),
        (1, 2024, 2),
        (1, 2025, 2),
        (2, 2023, 1),
        (2, 2025, 2),
    ]
    export = write_export(
        tmp_path,
        stg_channels=[{"channel_id": 1}, {"channel_id": 2, "is_digital": "TRUE"}],
        stg_transactions=[
            make_posting_on_day(
                key, f"{year}-06-01", customer_id=customer_id, channel_id=channel_id
            )
            for key, (customer_id, year, channel_id) in enumerate(activity)
        ],
    )
    assert sorted(collect_tuples(jobs.channel_migration(spark, export))) == [
        (2024, 1, 2, 1, True),
        (2025, 2, 2, 1, False),
    ]


def test_flows_are_aggregated_by_currency_and_direction(spark, tmp_path):
    export = write_export(
        tmp_path,
        stg_accounts=[
            {"account_id": 1, "currency": "IDR"},
            {"account_id": 2, "currency": "USD"},
        ],
        stg_transactions=[
            posting(1, amount=70),
            posting(2, amount=100, transaction_type="KREDIT"),
            posting(3, amount=999, status="FAILED"),
            posting(4, amount=5, account_id=2, transaction_type="pembayaran"),
        ],
    )
    march = date(2024, 3, 1)
    assert sorted(collect_tuples(jobs.currency_flows(spark, export))) == [
        (march, "IDR", 100, 70, 30),
        (march, "USD", 0, 5, -5),
    ]


def test_interest_accrues_on_inactive_days_through_close_date_and_is_rounded_once(
    spark, tmp_path
):
    balances = [
        (1, "2024-01-30", 9),
        (1, "2024-01-30", 1000),
        (1, "2024-03-02", -5),
        (2, "2025-12-31", 182.5),
    ]
    export = write_export(
        tmp_path,
        stg_accounts=[
            {"account_id": 1, "interest_rate": 3.65, "close_date": "2024-03-10"},
            {"account_id": 2, "interest_rate": 1},
        ],
        stg_transactions=[
            make_posting_on_day(key, day, account_id=account_id, balance_after=balance)
            for key, (account_id, day, balance) in enumerate(balances)
        ],
    )
    assert sorted(
        collect_tuples(
            jobs.interest_accrual(spark, export).drop("currency", "interest_rate")
        )
    ) == [
        (1, date(2024, 1, 1), 2, 2_000, Decimal("0.20")),
        (1, date(2024, 2, 1), 29, 29_000, Decimal("2.90")),
        (1, date(2024, 3, 1), 10, 1_000, Decimal("0.10")),
        (2, date(2025, 12, 1), 1, Decimal("182.50"), Decimal("0.01")),
    ]


def test_portfolio_fills_inactive_months_and_clamps_close_date_to_open_date(
    spark, tmp_path
):
    date_ranges = [
        ("2025-11-30", "2026-01-01"),
        ("2025-11-01", "2020-01-01"),
        ("2025-11-02", "2026-03-01"),
    ]
    date_ranges += [("2026-03-01", ""), ("soon", None)]
    accounts = [
        {"account_id": key, "open_date": dates[0], "close_date": dates[1]}
        for key, dates in enumerate(date_ranges)
    ]
    portfolio_df = jobs.account_portfolio_monthly(
        spark, write_export(tmp_path, stg_accounts=accounts)
    )
    assert sorted(collect_tuples(portfolio_df.drop("branch_id", "product_name"))) == [
        (date(2025, 11, 1), 3, 1, 2),
        (date(2025, 12, 1), 0, 0, 2),
        (date(2026, 1, 1), 0, 1, 1),
        (date(2026, 2, 1), 0, 0, 1),
    ]
