"""Test column functions on boundary values. All malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmart.functions import banking, dates, parsing
from bankmart.functions.draws import DeterministicRandom
from tests.support import settings, collect_tuples


@pytest.fixture
def check(spark):
    def check_cases(column_fn, input_types: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        schema = ", ".join(
            f"c{i} {sql_type}" for i, sql_type in enumerate(input_types.split())
        )
        df = spark.createDataFrame(inputs, schema)
        results = collect_tuples(df.select(column_fn(*map(F.col, df.columns))))
        assert {case: result for case, (result,) in zip(cases, results)} == cases

    return check_cases


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid = (
        "2023-02-29",
        "0000-01-01",
        "2024",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05 x",
        "2024-01-05\n",
        "",
        None,
    )
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    check(parsing.parse_date, "string", valid | dict.fromkeys(invalid))


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    invalid = (
        "2024-01-05",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 1:00:00",
    )
    check(
        parsing.parse_time,
        "string",
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(invalid),
    )


def test_parse_flag_matches_only_true_ignoring_case(check):
    false_cases = dict.fromkeys(("yes", "1", " true", None), False)
    check(parsing.parse_flag, "string", {"True": True, "TRUE": True} | false_cases)


def test_parse_number_accepts_only_valid_integers(check):
    invalid = ("1.0", "1e3", "2147483648", "\t7", "--4", "", "７")
    valid = {" +7 ": 7, "-2147483648": -(2**31), "0" * 30 + "5": 5}
    check(
        lambda text: parsing.parse_number(text, "int"),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_decimals_round_half_away_from_zero_and_overflow_to_null(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.5E+2": "150",
        ".5": "0.5",
        "5.": "5",
        "999.994": "999.99",
    }
    valid |= {
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e99": "0",
        "0." + "3" * 60: "0.33",
        "0" * 50 + "1": "1",
    }
    invalid = ("999.995", "1e999999999", "12,5", "NaN", "1e", ".", "1d")
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    check(lambda text: parsing.parse_number(text, "decimal(5,2)"), "string", cases)


def test_null_tokens_require_exact_case_sensitive_match(check):
    unchanged = {text: text for text in ("none", " NA", "Null", "0")}
    check(
        lambda _: parsing.nullify_missing_values("c0"),
        "string",
        unchanged | dict.fromkeys(parsing.NULL_TOKENS),
    )


def test_whole_years_increments_on_anniversary(check):
    leap_day = date(2020, 2, 29)
    cases = {
        (leap_day, date(2023, 2, 28)): 2,
        (leap_day, date(2023, 3, 1)): 3,
        (leap_day, date(2024, 2, 29)): 4,
        (date(2024, 6, 1), date(2024, 1, 1)): 0,
        (date(2024, 6, 1), date(2022, 6, 2)): -1,
        (None, leap_day): None,
    }
    check(dates.whole_years, "date date", cases)


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Jakarta", "Pacific/Apia", "America/Sao_Paulo"]
)
def test_calendar_functions_ignore_session_time_zone(spark, check, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        days = (date(2011, 12, 30), date(2018, 11, 4), date.min, date.max, None)
        check(
            lambda day: dates.date_from_key(dates.date_key(day)),
            "date",
            dict(zip(days, days)),
        )
        check(
            dates.month_year_label,
            "date",
            {date(2024, 5, 31): "May 2024", date.min: "Jan 0001", None: None},
        )
        check(
            dates.is_weekend,
            "date",
            {date(2023, 1, 1): True, date(2023, 1, 2): False, None: False},
        )
        timestamps = (
            "2018-11-04 00:30:00",
            "2011-12-30 12:00:00",
            "1969-12-31 23:59:59",
        )
        epoch_seconds = {
            ts: (datetime.fromisoformat(ts) - datetime(1970, 1, 1)).total_seconds()
            for ts in timestamps
        }
        check(
            lambda text: dates.wall_clock_seconds(parsing.parse_time(text)),
            "string",
            epoch_seconds,
        )


def test_segments_exclude_upper_bound_and_map_null_to_highest_segment(check):
    credit = {
        579: "Poor",
        580: "Fair",
        670: "Good",
        740: "Very Good",
        800: "Exceptional",
        None: "Exceptional",
    }
    salary = {
        4_999_999: "Low",
        5_000_000: "Lower Middle",
        15_000_000: "Middle",
        30_000_000: "Upper Middle",
    }
    tenure = {
        -1: "New (<1y)",
        1: "Growing (1-3y)",
        3: "Established (3-7y)",
        7: "Loyal (7y+)",
        None: "Loyal (7y+)",
    }
    amount = {
        99_999: "Micro",
        100_000: "Small",
        1_000_000: "Medium",
        5_000_000: "Large",
        None: "Very Large",
    }
    check(banking.credit_score_segment, "int", credit)
    check(banking.salary_segment, "int", salary | {50_000_000: "High", None: "High"})
    check(banking.tenure_segment, "int", tenure)
    check(banking.amount_segment, "int", amount | {20_000_000: "Very Large"})


def test_business_day_requires_both_flags_explicitly_false(check):
    cases = {
        ("False", "FALSE"): True,
        ("False", "True"): False,
        (None, "False"): False,
        ("no", "no"): False,
    }
    check(banking.is_business_day, "string string", cases)


def test_unknown_transaction_types_are_treated_as_credits(check):
    cases = {
        (10, 3, "pembayaran"): 7,
        (10, 3, "KREDIT"): 13,
        (10, 3, "DEBIT "): 13,
        (10, 3, None): 13,
    }
    check(banking.balance_after, "int int string", cases)


def test_codes_are_zero_padded_without_truncation(check):
    check(
        banking.customer_code,
        "bigint",
        {7: "CST000007", 12_345_678: "CST12345678", None: None},
    )
    check(
        banking.reference_no,
        "bigint date",
        {(5, date(999, 1, 2)): "REF0999010200000005", (5, None): None},
    )


def test_random_values_are_uniform_and_independent(spark):
    rng = DeterministicRandom(F.col("id"), seed=3)
    counts_df = (
        spark.range(80_000)
        .groupBy(rng.chance("a", 0.75), rng.integer("b", 5, 6))
        .count()
    )
    frequencies = {
        (hit, number): count / 80_000
        for hit, number, count in collect_tuples(counts_df)
    }
    assert frequencies == pytest.approx(
        {(True, 5): 0.375, (True, 6): 0.375, (False, 5): 0.125, (False, 6): 0.125},
        abs=0.01,
    )


def test_parse_iso_time_preserves_wall_clock_time_and_rejects_invalid_input(check):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "0001-01-01 23:59Z": datetime(1, 1, 1, 23, 59),
        "2024-03-01 10:11:12.25-15:59": datetime(2024, 3, 1, 10, 11, 12, 250_000),
        "9999-12-31T23:59:59.999999+07": datetime(9999, 12, 31, 23, 59, 59, 999_999),
    }
    suffixes = "Z +07 T T10 t10:11 T24:00 T10:60 T23:59:60 T1:11 T10:11.5 T10:11:12. T10:11:12.1234567".split()
    suffixes += [
        "T10:11z",
        "T10:11+16",
        "T10:11+0700",
        "T10:11+07:60",
        "  10:11",
        " 10:11 ",
        "T10:11\n",
    ]
    invalid = [
        None,
        "",
        "2023-02-29",
        "0000-01-01",
        " 2024-03-01",
        *(f"2024-03-01{suffix}" for suffix in suffixes),
    ]
    check(parsing.parse_iso_time, "string", valid | dict.fromkeys(invalid))
