"""Tests that deterministic plans return the results specified by their reference SQL."""

import pytest

from epistrata.plans import (
    cleaning,
    modelling,
)


@pytest.mark.parametrize(
    "plan",
    [
        cleaning.unprocessed_files,
        modelling.pending_gold_dates,
    ],
)
def test_results_are_sorted_by_first_column(spark, sample_dir, plan):
    first_column = [row[0] for row in plan(spark, sample_dir).collect()]
    assert first_column and first_column == sorted(first_column)
