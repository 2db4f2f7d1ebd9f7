"""Tests that every job and report matches its SQL definition and handles empty inputs."""

import pytest

from tagshelf.analytics import tags
from tagshelf.registry import JOBS, REPORTS
from tests.support import (
    assert_matches_definition,
    get_sql_definition,
    collect_sorted_rows,
    session_settings,
    run_checks_concurrently,
    write_inputs,
)

JOBS_AND_REPORTS = (*JOBS, *REPORTS)


@pytest.fixture(scope="module")
def on_messy_data(request, spark, messy_data):
    return run_checks_concurrently(
        request, lambda function: assert_matches_definition(spark, function, messy_data)
    )


@pytest.fixture(scope="module")
def as_if_large(request, spark, messy_data):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return run_checks_concurrently(
            request,
            lambda function: assert_matches_definition(spark, function, messy_data),
        )


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    data = write_inputs(tmp_path_factory.mktemp("empty"))

    def check(function):
        if get_sql_definition(function):
            assert_matches_definition(spark, function, data)
        else:
            one_row_per_day = function.__name__ in (
                "resume_range",
                "approx_active_apps",
            )
            assert len(collect_sorted_rows(function(spark, data))) == (
                90 if one_row_per_day else 0
            )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "function",
    [function for function in JOBS_AND_REPORTS if get_sql_definition(function)],
)
def test_matches_sql_definition_on_messy_data(on_messy_data, function):
    assert on_messy_data[function].result()


@pytest.mark.parametrize("function", JOBS_AND_REPORTS)
def test_handles_empty_inputs(on_no_data, function):
    on_no_data[function].result()
