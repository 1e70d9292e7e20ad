"""Check that every job with a SQL definition returns the same rows as that query."""

import inspect

import pytest

from downfield.catalog import JOBS
from downfield.definitions import has_definition
from downfield.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows, run_sql_definition

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_definition(name)]


def assert_job_matches_sql(spark, data_dir: str, name: str, **kwargs) -> None:
    """Run the job with only the kwargs it accepts and compare the result to its SQL definition."""
    job = JOBS[name]
    job_kwargs = {
        key: kwargs[key] for key in kwargs.keys() & inspect.signature(job).parameters
    }
    expected = run_sql_definition(data_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, data_dir, **job_kwargs), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_sample_data(spark, sample_dir, tmp_path, name):
    assert_job_matches_sql(spark, sample_dir, name, snapshot_dir=str(tmp_path))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_sql_on_dirty_skewed_data(spark, league_dir, name):
    stream_options = StreamOptions(files_per_batch=1)
    assert_job_matches_sql(spark, league_dir, name, options=stream_options)
