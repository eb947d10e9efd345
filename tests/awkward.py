"""Small synthetic bank dataset with many ties, boundary values and deliberately malformed strings."""

import random
from datetime import date, datetime, timedelta

from bankmart import schemas

ACCOUNT_IDS = (-7, 0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 2**62)
CUSTOMER_IDS = (-(2**63), -3, 0, *range(1, 57), 2**63 - 1)
NEW_KEYS = range(1_290, 1_304)
FLAGS = ("True", "true", "TRUE", "False", "false", "yes", "1", " true", "")
DATES = (
    "2020-02-29",
    "2023-02-28",
    "2024-03-10",
    "2025-02-28",
    "2025-03-01",
    "2027-03-01",
    "0001-01-01",
)
BAD_DATES = (
    "2023-02-29",
    "0000-01-01",
    "2024",
    "2024-3-05",
    "2024-03-05 ",
    "2024-03-05\n",
    "٢٠٢٤-٠٣-٠٥",
    "",
    "NA",
)
BAD_TIMES = (
    "2024-03-05 24:00:00",
    "2024-03-05T10:00:00",
    "2024-03-05 10:00:60",
    "2024-03-05 10:00:00.0",
    "2024-03-05",
)
NAMES = (
    "Ana Lim",
    " ana  LIM ",
    "Anna Lim",
    "Ana Lém",
    "Ana Li",
    "An Lin",
    "Bo",
    "B",
    "",
    "  ",
    "NA",
    "Zoë 😀 Tan",
    "Zoe Tan",
    'Lee, "Jo"\r\nSr\\',
    "#1",
    "x" * 101,
    "x" * 50 + "y" + "x" * 51,
)
# Transaction bursts start near DST transitions, at year and month boundaries, and far outside the date dimension.
BURST_STARTS = (
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 11, 3, 0, 55),
    datetime(2023, 12, 31, 23, 50),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 12, 31, 23, 59),
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 6, 30, 12),
    datetime(2025, 12, 3, 12),
    datetime(2026, 2, 28, 23),
    datetime(1969, 12, 31, 23, 55),
    datetime(1582, 10, 9),
    datetime(9999, 1, 1),
)
RECEIVED_AT = datetime(2025, 1, 8, 2)
GAP_SECONDS = (
    0,
    0,
    0,
    1,
    59,
    60,
    61,
    120,
    599,
    600,
    601,
    1_799,
    1_800,
    1_801,
    86_399,
    86_400,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in an export. The only guarantee is that staging keys are unique."""
    rng = random.Random(seed)
    rows_by_feed = {
        "branches": [_make_branch(rng, key) for key in range(6)],
        "channels": [_make_channel(rng, key) for key in range(5)],
        "dim_date": [
            _make_calendar_day(rng, start.date() + timedelta(days))
            for start in BURST_STARTS[:9]
            for days in range(-1, 8)
        ],
        "customers": [_make_customer(rng, key) for key in CUSTOMER_IDS],
        "accounts": [
            _make_account(rng, key)
            for key in sorted({*ACCOUNT_IDS, *range(10, 40)} - {5})
        ],
        "transactions": _make_transactions(rng),
    }
    rows_by_feed["fraud_labels"] = [
        _make_label(rng, key) for key in rng.sample(range(-20, 1_300), 160)
    ]
    tables = {
        schemas.FEEDS[feed].name: [_with_nulls(rng, row) for row in rows]
        for feed, rows in rows_by_feed.items()
    }
    for feed, archive in schemas.LINE_ARCHIVES.items():
        tables[archive.name] = _make_delivered_lines(rng, feed, rows_by_feed[feed])
    return tables | {schemas.FILE_ARCHIVE.name: _make_delivered_files()}


def _with_nulls(rng: random.Random, row: dict) -> dict:
    key_col, *value_cols = row
    return row | {name: None for name in value_cols if rng.random() < 0.03}


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: tuple) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _random_date(rng: random.Random) -> str:
    return _maybe_edge_case(rng, rng.choice(DATES), BAD_DATES)


def _make_branch(rng: random.Random, key: int) -> dict:
    return {
        "branch_id": key,
        "branch_name": rng.choice(("Quay", "quay", "Gate")),
        "region": rng.choice(("EAST", "WEST", None)),
        "branch_type": "FAR TOO LONG" if key == 4 else "MAIN",
        "open_date": "2016-02-29",
        "is_active": rng.choice(FLAGS),
    }


def _make_channel(rng: random.Random, key: int) -> dict:
    name = rng.choice(("App", "Desk", "Web", None))
    return {
        "channel_id": key,
        "channel_name": name,
        "channel_category": "café",
        "is_digital": FLAGS[2 * key],
    }


def _make_calendar_day(rng: random.Random, day: date) -> dict:
    return {
        "date_id": int(f"{day:%Y%m%d}"),
        "full_date": _maybe_edge_case(
            rng, str(day), (*BAD_DATES[:2], "2024-03-10", "2024-03-10")
        ),
        "week_of_year": _maybe_edge_case(rng, day.isocalendar().week, (0, 99)),
        "is_weekend": rng.choice(FLAGS),
        "is_holiday": rng.choice(FLAGS),
    }


def _make_customer(rng: random.Random, key: int) -> dict:
    salaries = ("4999999.9950", "15000000", "-0.005")
    return {
        "customer_id": key,
        "customer_code": _maybe_edge_case(rng, f"CST{key:06d}", ("cst000001", "")),
        "full_name": rng.choice(NAMES),
        "gender": _maybe_edge_case(rng, "😀", ("MF", "")),
        "birth_date": _maybe_edge_case(
            rng, rng.choice(("1988-02-29", "0001-01-01")), BAD_DATES
        ),
        "email": rng.choice(("m{}@example.org", " M{}@Example.org ", "{}", " ")).format(
            rng.randrange(30)
        ),
        "phone": rng.choice(("{}", " {}", "0{}", "")).format(rng.randrange(30)),
        "segment": rng.choice(("RETAIL", "RETAIL", "RETAIL", "retail", "VIP", None)),
        "registration_date": _random_date(rng),
        "branch_id": rng.randrange(7),
        "is_active": rng.choice(FLAGS),
        "credit_score": rng.choice((579, 580, 669, 670, 740, 799, 800)),
        "estimated_salary": _maybe_edge_case(
            rng, rng.choice(salaries), ("9999999999999.9950",)
        ),
    }


def _make_account(rng: random.Random, key: int) -> dict:
    return {
        "account_id": key,
        "account_no": _maybe_edge_case(rng, f"000{key:08d}", (str(key),)),
        "product_name": rng.choice(("Saver", "Term", None)),
        "open_date": _random_date(rng).replace("0001", "2021"),
        "close_date": rng.choice((None, "", _random_date(rng))),
        "status": rng.choice(("ACTIVE", "active", "ACTIVE ", "Closed", "DORMANT")),
        "interest_rate": _maybe_edge_case(
            rng, "1.2350", ("999.9949", "999.9950", "-999.9950")
        ),
        "customer_id": rng.choice((*CUSTOMER_IDS, 99)),
        "branch_id": rng.randrange(4),
    }


def _make_transactions(rng: random.Random) -> list[dict]:
    rows = []
    keys = iter(rng.sample(range(-20, 1_280), 1_300))
    for timestamp in BURST_STARTS:
        for _ in range(50):
            timestamp += timedelta(seconds=rng.choice(GAP_SECONDS))
            amount = rng.choice(
                (100, 100, 100, 100, "0.01", 0, -5, 500, 501, "99999.99", 20_000_000)
            )
            is_transfer = rng.random() < 0.5
            txn_types = (
                ("TRANSFER_OUT", "transfer_in")
                if is_transfer
                else rng.choices(("DEBIT", "debit", "KREDIT"), k=2)
            )
            rows += [
                _make_transaction(rng, next(keys), timestamp, txn_type, amount)
                for txn_type in txn_types
            ]
    return rows


def _make_transaction(
    rng: random.Random, key: int, timestamp: datetime, txn_type: str, amount: object
) -> dict:
    statuses = (
        ("SUCCESS", "Success")
        if "_" in txn_type
        else ("SUCCESS", "success", "FAILED", "failed", "FAILED")
    )
    return {
        "transaction_id": key,
        "transaction_code": _maybe_edge_case(rng, f"TRX{key:010d}", ("null", "TRX1")),
        "account_id": rng.choice(ACCOUNT_IDS),
        "customer_id": rng.choice(
            (*CUSTOMER_IDS[: rng.choice((6, 45))], 99, rng.choice(NEW_KEYS))
        ),
        "branch_id": rng.randrange(7),
        "channel_id": rng.choice((1, 1, 1, *range(6))),
        "transaction_date": _maybe_edge_case(rng, str(timestamp.date()), BAD_DATES),
        "transaction_at": _maybe_edge_case(rng, str(timestamp), BAD_TIMES),
        "transaction_type": txn_type,
        "amount": _maybe_edge_case(rng, amount, ("9999999999999.99", None)),
        "balance_before": rng.choice((0, 100, 100, "-9999999999999.99")),
        "balance_after": rng.choice((0, 100, 100, "9999999999999.99")),
        "status": _maybe_edge_case(
            rng, rng.choice(statuses), ("PENDING", "SUCCESS ", "REVERSED_LATER")
        ),
        "reference_no": _maybe_edge_case(
            rng,
            f"REF{timestamp:%Y%m%d}{key:08d}",
            ("R" * 31, 'ends in a quote"', "two\nlines"),
        ),
    }


def _make_label(rng: random.Random, key: int) -> dict:
    return {
        "transaction_id": key,
        "is_fraud": rng.choice(FLAGS),
        "fraud_type": rng.choice(("SKIMMING", "skimming", "PHISHING", "P" * 31)),
        "fraud_score": rng.choice(("0.7", "0.7001", "0.95", None)),
        "flagged_at": _maybe_edge_case(
            rng,
            str(rng.choice(BURST_STARTS) + timedelta(seconds=rng.randrange(9))),
            BAD_TIMES,
        ),
    }


def _random_number_text(
    rng: random.Random, number: object, sql_type: str
) -> str | None:
    """Format a number as a CSV field, occasionally substituting a null token or a valid but unusual numeric string."""
    if rng.random() < 0.2:
        decimal_values = () if sql_type == "int" else ("1.5E+0", ".5", "5.", "-0.00005")
        return rng.choice((" +7 ", "007", "N/A", "", *decimal_values))
    return None if number is None else str(number)


def _make_delivered_lines(
    rng: random.Random, feed: str, staging_rows: list[dict]
) -> list[dict]:
    """Generate seven deliveries. Delivery 3 has a duplicate key, 4 has null keys and 9 has invalid numbers."""
    table, lines = schemas.FEEDS[feed], []
    numeric_cols = [
        name
        for name, dtype in table.columns.items()
        if dtype != "string" and not name.endswith("_id")
    ]
    keys = [row[table.key] for row in staging_rows[:14]] + list(NEW_KEYS)
    for delivery_no in (0, 2, 3, 4, 9, 10, 11):
        rows = []
        for key in rng.sample(keys, 12):
            existing_rows = [row for row in staging_rows if row[table.key] == key]
            row = _with_nulls(
                rng, rng.choice([*existing_rows, rng.choice(staging_rows)])
            ) | {table.key: key}
            rows.append(
                row
                | {
                    name: _random_number_text(rng, row[name], table.columns[name])
                    for name in numeric_cols
                }
            )
        if delivery_no == 3:
            rows.append(rows[0])
        if delivery_no == 4:
            rows[0][table.key] = rows[1][table.key] = None
        if delivery_no == 9:
            for row, text in zip(
                rows,
                ("12,5", "1" * 24, "1e40", "7.0.0", " ", "\t7", "1e", "٧", "Infinity"),
            ):
                row[rng.choice(numeric_cols)] = text
        for row in rows:
            metadata = {
                "line_id": rng.getrandbits(40),
                "delivery_no": delivery_no,
                "received_at": RECEIVED_AT,
            }
            lines += [metadata | row] * rng.choice((1, 1, 1, 3))
    rng.shuffle(lines)
    return lines


def _make_delivered_files() -> list[dict]:
    files = [
        ("branches", 10, "a10", "branch_id,region\n1,first by path\n6,NA\n"),
        ("branches", 10, "a9", 'region,branch_id\r\n\r\n"second\r\nby path", +1 \r\n'),
        ("branches", 9, "z", 'branch_id,city,branch_type\n1,"a ""b"", c",""\n4,\\,SUB'),
        ("branches", 11, "b", 'branch_id,city\n2,"never closed\n3,x\n'),
        ("branches", 12, "c", "branch_id,city\n02,x\n2,y\n"),
        ("Branches", 13, "d", "branch_id,city\n2,another feed\n"),
        ("channels", -1, "e", "channel_id\n5\n\n1\n"),
        ("channels", 1, "f", "channel_id,channel_name,channel_name\n1,a,b\n"),
        ("channels", 2, "g", ""),
        ("channels", 3, "h", 'channel_id,channel_name\n1,"closed"early\n'),
        ("channels", 4, "i", 'channel_id,channel_name\n2,5" screen\n'),
        ("dim_date", 1, "j", "date_id,year\n19691231,2147483648\n"),
        ("dim_date", 2, "k", "date_id,year\n19700101,1970\n20240310,\n"),
        ("dim_date", 3, "l", "date_id,year\n19700102\n"),
    ]
    return [
        {
            "file_path": path,
            "feed": feed,
            "delivery_no": delivery_no,
            "received_at": RECEIVED_AT,
            "content": content,
        }
        for feed, delivery_no, path, content in files
    ]
