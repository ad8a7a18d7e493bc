"""Compare jobs with their reference SQL on sample and edge-case data, and check empty inputs."""

import pytest

from clickstrata.definitions import has_definition
from clickstrata.jobs import get_batch_jobs
from tests.helpers import assert_matches_reference_sql
from tests.odd_tables import write_tables

JOBS = get_batch_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_definition(name)]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_matches_reference_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_in_non_utc_session(
    spark, settings, odd_dir, name
):
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_reference_sql(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
