"""Test jobs against hand-computed results to catch bugs they share with their equivalent SQL."""

from datetime import date
from decimal import Decimal

import pytest

from haulscope.session import run_concurrently
from tests.examples import dashboard, insights, network, planning, quality, upkeep
from tests.support import to_tuples, write_tables

EXAMPLES = {
    example.job.__name__: example
    for group in (dashboard, insights, network, planning, quality, upkeep)
    for example in group.EXAMPLES
}


def as_written(value: object) -> object:
    if isinstance(value, date):
        return str(value)
    return round(float(value), 9) if isinstance(value, Decimal | float) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, list[tuple] | Exception]:
    """Run the selected examples concurrently for speed and return each one's rows or exception."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    source_dirs = {
        test.callspec.params["name"]: tmp_path_factory.mktemp("example")
        for test in selected_tests
    }

    def run_example(name: str) -> list[tuple] | Exception:
        example = EXAMPLES[name]
        try:
            return to_tuples(
                example.job(spark, write_tables(source_dirs[name], **example.tables))
            )
        except Exception as exc:
            return exc

    return dict(zip(source_dirs, run_concurrently(spark, run_example, source_dirs)))


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_rows(results, name):
    if isinstance(results[name], Exception):
        raise results[name]
    actual, expected = (
        [tuple(map(as_written, row)) for row in rows]
        for rows in (results[name], EXAMPLES[name].expected)
    )
    if not EXAMPLES[name].is_sorted:
        actual = sorted(actual, key=repr)
        expected = sorted(expected, key=repr)
    assert actual == expected
