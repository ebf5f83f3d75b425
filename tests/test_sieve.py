"""Tests that the join prefilter lets most rows skip the shuffle without dropping any."""

import pytest

from staffweave.operators.sieve import sieved
from staffweave.plans import comparisons
from staffweave.plans.staging import StagedSources
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("words", [1, 1000])
def test_prefilter_preserves_all_rows_and_has_no_false_negatives(spark, words):
    df = spark.range(2000).selectExpr("id", "string(nullif(id % 500, 0)) AS key")
    candidates_df, unmatched_df = sieved(df, df.filter("id % 10 = 0"), "key", words)
    assert (
        collect_sorted_rows(candidates_df.union(unmatched_df))
        == collect_sorted_rows(df)
        and unmatched_df.filter("id % 10 = 0").isEmpty()
    )


def test_later_export_joins_only_candidate_accounts(spark, monkeypatch):
    def lookup_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    join_input_counts = []
    original_lookup = comparisons.salted_lookup
    monkeypatch.setattr(comparisons, "salted_lookup", lookup_spy)
    earlier_df = spark.range(2000).selectExpr(
        "id AS row_no", "'GT-' || nullif(id % 1000, 0) AS employee_id"
    )
    later_df = earlier_df.filter("row_no < 10").selectExpr(
        "-row_no AS row_no", "employee_id"
    )
    sources = comparisons.apply_later_export(
        StagedSources(earlier_df, earlier_df, earlier_df),
        StagedSources(later_df, later_df, later_df),
    )
    assert collect_sorted_rows(sources.payroll) == collect_sorted_rows(
        earlier_df.filter("row_no % 1000 >= 10").union(later_df)
    )
    assert join_input_counts == [20, 20]
