"""Report jobs that run against the bank's tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart.bank import REPORTING_DATE, Bank
from bankmart.reports import accounts, core, customers, estimates, trends
from bankmart.schemas import STG_CUSTOMERS
from bankmart.sources.store import open_store

# End of the last financial year, the default cutoff for interest accrual.
INTEREST_PERIOD_END = date(2025, 12, 31)


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and value of successful transactions per calendar day."""
    bank = Bank(spark, data_dir)
    return core.daily_transactions(bank.transactions, bank.dates)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by turnover."""
    bank = Bank(spark, data_dir)
    return core.top_customers(bank.transactions, bank.customers)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment."""
    return core.segment_distribution(Bank(spark, data_dir).customers)


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover by branch name and region, highest first."""
    bank = Bank(spark, data_dir)
    return core.branch_performance(bank.transactions, bank.branches)


def channel_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover by channel and week number to show each channel's seasonality."""
    bank = Bank(spark, data_dir)
    return core.channel_usage(bank.transactions, bank.channels, bank.dates)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover and average balance by account product, highest turnover first."""
    bank = Bank(spark, data_dir)
    return core.product_performance(bank.transactions, bank.accounts)


def fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most suspicious transactions with their customer and channel."""
    bank = Bank(spark, data_dir)
    return core.fraud_watchlist(bank.fact, bank.customers, bank.channels)


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with three or more failed transactions."""
    return core.repeated_failures(Bank(spark, data_dir).transactions)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched and unmatched turnover per dimension lookup to explain differences in report totals."""
    bank = Bank(spark, data_dir)
    dimensions = {
        "date": bank.dates,
        "branch": bank.branches,
        "channel": bank.channels,
        "customer": bank.customers,
        "account": bank.accounts,
    }
    return core.reconcile_turnover(bank.transactions, dimensions)


def transaction_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly turnover with period-over-period growth."""
    return trends.transaction_growth(Bank(spark, data_dir).transactions)


def branch_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches within each region by transaction value and count."""
    bank = Bank(spark, data_dir)
    return trends.branch_rank_in_region(bank.transactions, bank.branches)


def digital_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digital channels' share of transactions per week and over the trailing quarter."""
    bank = Bank(spark, data_dir)
    return trends.digital_share_trend(bank.transactions, bank.channels)


def channel_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between primary channels."""
    bank = Bank(spark, data_dir)
    return trends.channel_migration(bank.transactions, bank.channels)


def region_channel_month_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover and distinct customer counts by region, channel and month, with all subtotals."""
    bank = Bank(spark, data_dir)
    return trends.region_channel_month_cube(
        bank.transactions, bank.branches, bank.channels
    )


def most_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers in each segment by transaction count."""
    bank = Bank(spark, data_dir)
    return customers.most_active_customers(bank.transactions, bank.customers)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer: accounts, turnover, primary channel, failures and fraud."""
    bank = Bank(spark, data_dir)
    return customers.customer_360(bank.customers, bank.accounts, bank.fact)


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each customer with transactions from 1 to 5 on recency, frequency and monetary value."""
    bank = Bank(spark, data_dir)
    return customers.customer_rfm(bank.transactions, bank.customers, as_of)


def credit_salary_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, turnover and failure rate by credit band and salary band."""
    bank = Bank(spark, data_dir)
    loaded_customers = bank.read(STG_CUSTOMERS).join(
        bank.customers, "customer_id", "left_semi"
    )
    return customers.credit_salary_matrix(loaded_customers, bank.transactions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new customers that is active in each later month."""
    bank = Bank(spark, data_dir)
    return customers.cohort_retention(bank.customers, bank.transactions)


def account_monthly_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's monthly opening balance, debits, credits and closing balance, partitioned by month."""
    statements = accounts.build_monthly_statements(Bank(spark, data_dir).transactions)
    return open_store(spark, output_dir).replace(
        accounts.STATEMENTS, statements.hint("rebalance", "month_start")
    )


def product_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total end-of-day balance per product for every calendar day."""
    bank = Bank(spark, data_dir)
    return accounts.product_daily_balances(bank.transactions, bank.accounts, bank.dates)


def interest_accrual(
    spark: SparkSession, data_dir: str, as_of: date = INTEREST_PERIOD_END
) -> DataFrame:
    """Calculate each account's monthly interest from its end-of-day balances and interest rate."""
    bank = Bank(spark, data_dir)
    return accounts.interest_accrual(bank.transactions, bank.accounts, as_of)


def account_portfolio_monthly(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count accounts opened, closed and still open per branch, product and month."""
    return accounts.build_monthly_portfolio(Bank(spark, data_dir).accounts, as_of)


def currency_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflow, outflow and net flow per month and currency."""
    bank = Bank(spark, data_dir)
    return accounts.currency_flows(bank.transactions, bank.accounts)


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return accounts that are marked active but have had no activity for a year."""
    bank = Bank(spark, data_dir)
    return accounts.dormant_accounts(bank.accounts, bank.transactions, as_of)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per channel and month."""
    return estimates.active_customers(Bank(spark, data_dir).transactions)


def approx_rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts in the 30-day window ending on each calendar day."""
    bank = Bank(spark, data_dir)
    return estimates.rolling_active_accounts(bank.transactions, bank.dates)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type and channel, as a guide for setting limits."""
    return estimates.amount_quantiles(Bank(spark, data_dir).transactions)


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that each have roughly 0.2% or more of all transactions, with estimated counts."""
    return estimates.busiest_accounts(Bank(spark, data_dir).transactions)
