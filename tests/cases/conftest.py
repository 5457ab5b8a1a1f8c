"""Hand-written test cases: a few input rows per job rule, with manually computed results."""

import pytest

from oncoweave.jobs import find_jobs


@pytest.fixture
def run(spark, study):
    """Run a job by name on the test's study."""
    return lambda name, **options: find_jobs()[name](spark, study.path, **options)
