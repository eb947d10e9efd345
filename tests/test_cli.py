"""End-to-end CLI tests, from feed ingestion through warehouse loading to reporting."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankmart.bank import Bank
from bankmart.catalog import get_all_jobs
from bankmart.cli import main
from bankmart.definitions import get_definition_sql
from bankmart.schemas import FEEDS, STAGING_TABLES
from bankmart.sources.csv_feeds import write_feed
from tests.support import (
    assert_matches_sql,
    connect,
    make_df,
    leaving_no_scratch,
    posting,
    write_export,
)


def test_valid_feeds_load_in_strict_mode_and_reports_match_sql(spark, tmp_path, capsys):
    # Synthetic data for a small bank.
    feeds_dir = tmp_path / "feeds"
    warehouse_dir = str(tmp_path / "warehouse")
    rows_by_feed = {
        "branches": [{"branch_id": 1}],
        "channels": [{"channel_id": 1, "channel_name": "Teller"}],
        "dim_date": [
            {"date_id": 20240300 + day, "full_date": f"2024-03-0{day}"}
            for day in (1, 2, 3)
        ],
        "customers": [
            {"customer_id": key, "full_name": f"Customer, no. {key}"}
            for key in range(60)
        ],
        "accounts": [{"account_id": key, "customer_id": key} for key in range(60)],
        "transactions": [
            posting(key, 60 * key, account_id=key % 60, customer_id=key % 60)
            for key in range(3000)
        ],
        "fraud_labels": [
            {"transaction_id": key, "is_fraud": "True", "fraud_score": 0.9}
            for key in range(0, 3000, 99)
        ],
    }
    for feed, rows in rows_by_feed.items():
        write_feed(make_df(spark, FEEDS[feed], rows), str(feeds_dir / f"{feed}.csv"))
    with leaving_no_scratch(spark):
        assert (
            main(
                [
                    "load",
                    str(feeds_dir),
                    warehouse_dir,
                    "--strict",
                    "--incremental",
                    "--as-of",
                    "2026-02-28",
                ]
            )
            == 0
        )

    capsys.readouterr()
    query = "SELECT concat('rows=', count(*)) FROM fact_transaction JOIN dim_accounts USING (account_id)"
    main(["sql", query, warehouse_dir])
    assert "rows=3000" in capsys.readouterr().out

    main(["compact", warehouse_dir])
    main(["superseded", warehouse_dir])
    assert [Path(path).name for path in capsys.readouterr().out.splitlines()] == [
        *["0000000001-empty"] * 6,
        "0000000001-full",
        *["0000000001-empty"] * 7,
    ]

    main(["publish", warehouse_dir, str(tmp_path / "published")])
    assert (
        pq.read_table(f"{capsys.readouterr().out.strip()}/fact_transaction").num_rows
        == 3000
    )

    export = write_export(tmp_path / "export")
    for table in STAGING_TABLES:
        pq.write_table(
            Bank(spark, warehouse_dir).read(table).toArrow(),
            f"{export}/{table.name}.parquet",
        )
    for job in ("daily_transactions", "fraud_watchlist", "customer_360"):
        main(["run", job, warehouse_dir, "--save", str(tmp_path / job)])
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / job)),
            connect(export),
            get_definition_sql(job),
        )


def test_job_cleans_up_scratch_files(spark, awkward_export, tmp_path):
    with leaving_no_scratch(spark):
        main(
            ["run", "customer_rfm", awkward_export, "--save", str(tmp_path / "scores")]
        )
    assert pq.read_table(tmp_path / "scores").num_rows


def test_every_job_is_documented_in_cli_and_readme(capsys):
    main(["jobs"])
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs.keys() == get_all_jobs().keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_rejects_unsupported_job_option(empty_export):
    with pytest.raises(SystemExit, match="takes no as_of"):
        main(["run", "top_customers", empty_export, "--as-of", "2025-01-01"])
