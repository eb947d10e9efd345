"""Compare jobs with their SQL definitions where available, and check that every job handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bankmart.catalog import get_all_jobs
from bankmart.definitions import get_definition_sql, has_definition
from tests.support import assert_matches_sql, connect, settings

JOBS = get_all_jobs()
JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_definition(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_first_load": 13,
    "warehouse_restart": 13,
    "warehouse_publish": 6,
    "dashboard_refresh": 8,
    "report_reconciliation": 15,
    "approx_column_profile": 47,
}


@pytest.fixture(scope="class")
def export(request):
    return request.getfixturevalue(request.cls.export_fixture)


@pytest.fixture(scope="class")
def results(request, spark, export):
    """Yield a future per selected job, keyed by name. Small jobs mostly wait on Spark, so they run concurrently."""
    job_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    no_cross_joins = {"spark.sql.crossJoin.enabled": False}
    with settings(spark, no_cross_joins | request.cls.settings), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, export).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnTheSample:
    export_fixture = "sample_export"
    settings = {}

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_job_matches_sql_definition(self, results, export, name):
        assert_matches_sql(
            results[name].result(), connect(export), get_definition_sql(name)
        )


class TestOnAwkwardRows:
    export_fixture = "awkward_export"
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": False}

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_job_matches_sql_definition(self, results, export, name):
        assert results[name].result().num_rows > 0
        assert_matches_sql(
            results[name].result(), connect(export), get_definition_sql(name)
        )


class TestOnEmptyTables:
    export_fixture = "empty_export"
    settings = {}

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, results, export, name):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        if has_definition(name):
            assert_matches_sql(
                results[name].result(), connect(export), get_definition_sql(name)
            )
