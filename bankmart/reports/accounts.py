"""Account balance and activity reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.banking import (
    is_debit,
    has_account_and_time,
    status_is,
    is_successful,
    total,
    sum_or_zero,
)
from bankmart.functions.dates import month_starts
from bankmart.operators.spreading import repartition_by_row_count
from bankmart.schemas import MONEY, MONEY_TOTAL, Table

DAYS_PER_YEAR = 365

STATEMENTS = Table(
    "account_monthly_statement",
    {
        "account_id": "bigint",
        "month_start": "date",
        "tx_count": "bigint",
        "opening_balance": MONEY,
        "debit_total": MONEY_TOTAL,
        "credit_total": MONEY_TOTAL,
        "closing_balance": MONEY,
    },
    key_width=2,
    partition_by=("month_start",),
)


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Aggregate successful postings into one statement per account and month, based on event time."""
    posting_order = F.struct("transaction_at", "transaction_id")
    debit = is_debit(F.col("transaction_type"))
    amount = F.col("amount")
    return (
        transactions.filter(is_successful() & has_account_and_time())
        .groupBy(
            "account_id",
            F.trunc(F.col("transaction_at").cast("date"), "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("tx_count"),
            F.min_by("balance_before", posting_order).alias("opening_balance"),
            sum_or_zero(F.when(debit, amount)).alias("debit_total"),
            sum_or_zero(F.when(~debit, amount)).alias("credit_total"),
            F.max_by("balance_after", posting_order).alias("closing_balance"),
        )
    )


def product_daily_balances(
    transactions: DataFrame, accounts: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute each product's end-of-day balance per calendar day, over accounts with a known balance by that day.

    Forward-filling every account would produce one row per account and day. Instead, balance deltas are
    computed on each account's active days and accumulated into a running total per product.
    Both windows have at most one row per day in each partition.
    """
    daily_deltas = (
        _closing_balances(transactions)
        .withColumn(
            "before",
            F.lag("balance").over(Window.partitionBy("account_id").orderBy("day")),
        )
        .join(accounts.select("account_id", "product_name"), "account_id")
        .groupBy("product_name", "day")
        .agg(
            F.count_if(F.col("before").isNull()).alias("newcomers"),
            total(F.col("balance") - F.zeroifnull("before")).alias("change"),
        )
    )
    product_window = Window.partitionBy("product_name").orderBy("day")
    running_totals = daily_deltas.select(
        "product_name",
        "day",
        F.lead("day").over(product_window).alias("next_change"),
        F.sum("newcomers").over(product_window).alias("account_count"),
        F.sum("change").over(product_window).cast(MONEY_TOTAL).alias("total_balance"),
    )

    calendar_days = dates.select(F.unix_date("full_date").alias("calendar_day"))
    first_day = F.greatest("day", calendar_days.agg(F.min("calendar_day")).scalar())
    last_day = F.least(
        F.col("next_change") - 1, calendar_days.agg(F.max("calendar_day")).scalar()
    )
    return (
        running_totals.withColumns({"first_day": first_day, "last_day": last_day})
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("calendar_day", F.explode(F.sequence("first_day", "last_day")))
        .join(calendar_days, "calendar_day", "left_semi")
        .withColumn("balance_date", F.date_from_unix_date("calendar_day"))
        .select("product_name", "balance_date", "account_count", "total_balance")
    )


def interest_accrual(
    transactions: DataFrame, accounts: DataFrame, period_end: date
) -> DataFrame:
    """Compute each account's monthly simple interest on end-of-day balances. Negative balances earn nothing.

    Interest accrues from the account's first balance to the earlier of its close date and `period_end`. Balances
    are represented as validity intervals split only at month boundaries, which avoids one row per account and day.
    The day count convention is Actual/365, and each month's interest is rounded once.
    """
    next_change = F.lead("day").over(Window.partitionBy("account_id").orderBy("day"))
    valid_from = F.col("since")
    valid_to = F.col("through")
    month = F.col("month_start")
    accrual_days = (
        F.datediff(F.least(valid_to, F.last_day(month)), F.greatest(valid_from, month))
        + 1
    )
    # Narrow the precision so the division keeps enough scale to round the same way as the exact quotient.
    interest = (
        F.col("earning_balance_sum").cast("decimal(17,2)")
        * F.col("interest_rate")
        / (100 * DAYS_PER_YEAR)
    )
    return (
        repartition_by_row_count(
            _closing_balances(transactions), "account_id", transactions.count()
        )
        .withColumns(
            {
                "since": F.date_from_unix_date("day"),
                "through": F.date_from_unix_date(next_change - 1),
            }
        )
        .join(
            accounts.select("account_id", "currency", "interest_rate", "close_date"),
            "account_id",
        )
        .withColumn("through", F.least(valid_to, "close_date", F.lit(period_end)))
        .filter(valid_from <= valid_to)
        .withColumn("month_start", F.explode(month_starts(valid_from, valid_to)))
        .groupBy("account_id", "month_start", "currency", "interest_rate")
        .agg(
            F.sum(accrual_days).cast("int").alias("accrual_days"),
            total(F.greatest("balance", F.lit(0)) * accrual_days).alias(
                "earning_balance_sum"
            ),
        )
        .withColumn("interest", interest.cast(MONEY_TOTAL))
    )


def build_monthly_portfolio(accounts: DataFrame, as_of: date) -> DataFrame:
    """Count opened, closed and still-open accounts per branch and product for every month since its first opening.

    An account counts as closed on its close date regardless of status, but never before its open date. The window
    runs only over months with openings or closings; months without events are forward-filled afterwards.
    """
    group_keys = ["branch_id", "product_name"]
    month = F.col("month")
    effective_close_date = F.when(
        F.col("close_date") <= as_of, F.greatest("open_date", "close_date")
    )
    portfolio_window = Window.partitionBy(*group_keys).orderBy(month)
    has_events = F.col("month_start") == month
    return (
        accounts.filter(F.col("open_date") <= as_of)
        .unpivot(
            group_keys,
            [F.col("open_date").alias("opened"), effective_close_date.alias("closed")],
            "event",
            "day",
        )
        .dropna(subset="day")
        .groupBy(*group_keys, F.trunc("day", "month").alias("month"))
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "closed")
            )
        )
        .withColumn(
            "open_at_end",
            F.sum(F.col("opened") - F.col("closed")).over(portfolio_window),
        )
        .withColumn(
            "through",
            F.coalesce(F.lead(month).over(portfolio_window) - 1, F.lit(as_of)),
        )
        .withColumn("month_start", F.explode(month_starts(month, F.col("through"))))
        .withColumns(
            {
                event: F.when(has_events, F.col(event)).otherwise(0)
                for event in ("opened", "closed")
            }
        )
        .select(*group_keys, "month_start", "opened", "closed", "open_at_end")
    )


def currency_flows(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum successful inflows and outflows per booking month and account currency.

    Unlike gross turnover, this separates directions and currencies. Postings on unknown accounts have a null currency.
    """
    debit = is_debit(F.col("transaction_type"))
    amount = F.col("amount")
    account_flows = (
        transactions.filter(is_successful() & F.col("booking_date").isNotNull())
        .groupBy("account_id", F.trunc("booking_date", "month").alias("month_start"))
        .agg(
            total(F.when(~debit, amount)).alias("inflow"),
            total(F.when(debit, amount)).alias("outflow"),
        )
    )
    return (
        account_flows.join(accounts, "account_id", "left")
        .groupBy("month_start", "currency")
        .agg(
            sum_or_zero("inflow").alias("inflow"),
            sum_or_zero("outflow").alias("outflow"),
        )
        .withColumn("net_flow", (F.col("inflow") - F.col("outflow")).cast(MONEY_TOTAL))
    )


def dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, as_of: date, min_idle_days: int = 365
) -> DataFrame:
    """Find accounts marked active that have been idle for at least `min_idle_days`.

    Idle time is measured from the last successful transaction, or from the open date if there is none.
    """
    last_activity = (
        transactions.filter(is_successful() & (F.col("booking_date") <= as_of))
        .groupBy("account_id")
        .agg(F.max("booking_date").alias("last_transaction_date"))
    )
    return (
        accounts.filter(status_is(F.col("status"), "ACTIVE"))
        .join(last_activity, "account_id", "left")
        .withColumn(
            "idle_days",
            F.datediff(F.lit(as_of), F.coalesce("last_transaction_date", "open_date")),
        )
        .filter(F.col("idle_days") >= min_idle_days)
        .select(
            "account_id",
            "customer_id",
            "product_name",
            "last_transaction_date",
            "idle_days",
        )
    )


def _closing_balances(transactions: DataFrame) -> DataFrame:
    """Return each account's end-of-day `balance` for every `day` (days since the Unix epoch) with a posted balance."""
    return (
        transactions.filter(
            is_successful()
            & has_account_and_time()
            & F.col("balance_after").isNotNull()
        )
        .groupBy(
            "account_id", F.unix_date(F.col("transaction_at").cast("date")).alias("day")
        )
        .agg(
            F.max_by(
                "balance_after", F.struct("transaction_at", "transaction_id")
            ).alias("balance")
        )
    )
