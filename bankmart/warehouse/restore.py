"""Restore a warehouse and its feed directory from an export of the bank's tables."""

from functools import partial

from bankmart.bank import Bank
from bankmart.schemas import FEEDS, FILE_ARCHIVE, LINE_ARCHIVES
from bankmart.session import run_concurrently
from bankmart.sources import archive
from bankmart.sources.scratch import scratch_path
from bankmart.sources.store import TableStore


def restore_feeds(bank: Bank, store: TableStore, *feeds: str) -> str:
    """Seed any missing staging tables for the given feeds and write their deliveries as CSV.

    Return the path of the new feed directory.
    """
    feed_dir = scratch_path(bank.spark, "feeds")
    staging_tasks = [partial(restore_staging, bank, store, feed) for feed in feeds]
    delivery_tasks = [
        partial(_restore_deliveries, bank, feed_dir, feed) for feed in feeds
    ]
    run_concurrently(bank.spark, staging_tasks + delivery_tasks)
    return feed_dir


def restore_staging(bank: Bank, store: TableStore, feed: str) -> None:
    """Copy a feed's staging table into the store if it does not already exist."""
    store.seed(FEEDS[feed], bank.before_deliveries(FEEDS[feed]))


def _restore_deliveries(bank: Bank, feed_dir: str, feed: str) -> None:
    if feed in LINE_ARCHIVES or not bank.holds(FILE_ARCHIVE):
        archive.restore_lines(bank.archive(feed), feed_dir, feed)
    else:
        archive.restore_files(bank.read(FILE_ARCHIVE), feed_dir, feed)
