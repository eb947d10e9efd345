"""Run test modules and classes in parallel worker processes, each with its own Spark session.

Small Spark jobs spend most of their time planning on one core. `TEST_WORKERS=1` runs everything in one process.
"""

import multiprocessing
import os
import queue
import sys
from itertools import groupby

import pytest


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config, groups = session.config, _groups(session)
    num_workers = min(
        len(groups), int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    )
    if (
        num_workers < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    context = multiprocessing.get_context("spawn")
    group_queue = context.SimpleQueue()
    report_queue = context.Queue()
    for group_index in [*reversed(range(len(groups))), *[None] * num_workers]:
        group_queue.put(group_index)
    pytest_args = [*config.invocation_params.args]
    basetemp_args = (
        f"--basetemp={config._tmp_path_factory.mktemp('worker')}"
        for _ in range(num_workers)
    )
    workers = [
        context.Process(
            target=_Worker(group_queue, report_queue), args=[*pytest_args, arg]
        )
        for arg in basetemp_args
    ]
    for worker in workers:
        worker.start()
    try:
        _relay_reports(session, report_queue, workers)
    finally:
        for worker in workers:
            worker.join(timeout=5)
            worker.terminate()
    return True


def _groups(session: pytest.Session) -> list[list[pytest.Item]]:
    return [
        list(items) for _, items in groupby(session.items, lambda item: item.parent)
    ]


def _relay_reports(
    session: pytest.Session, report_queue: queue.Queue, workers: list
) -> None:
    config = session.config
    num_pending = len(session.items)
    while num_pending:
        any_worker_alive = any(worker.is_alive() for worker in workers)
        try:
            report = config.hook.pytest_report_from_serializable(
                config=config, data=report_queue.get(timeout=1)
            )
        except queue.Empty:
            if any_worker_alive:
                continue
            raise session.Interrupted(
                f"the workers ended with {num_pending} tests unfinished"
            ) from None
        config.hook.pytest_runtest_logreport(report=report)
        num_pending -= report.when == "teardown"
        if session.shouldfail:
            raise session.Failed(session.shouldfail)


class _Worker:
    """Pytest worker that consumes test group indices from one queue and publishes test reports to another."""

    def __init__(self, group_queue: queue.SimpleQueue, report_queue: queue.Queue):
        self.numbers = group_queue
        self.reports = report_queue

    def __call__(self, *pytest_args: str) -> None:
        os.environ["TEST_WORKERS"] = "1"
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
        pytest.main(list(pytest_args), plugins=[self])

    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        self.config = session.config
        for items in map(_groups(session).__getitem__, iter(self.numbers.get, None)):
            # Pass the session as the final nextitem so session-scoped fixtures are not torn down between groups.
            for item, next_item in zip(items, [*items[1:], session]):
                self.config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
        return True

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        self.reports.put(
            self.config.hook.pytest_report_to_serializable(
                config=self.config, report=report
            )
        )
