"""Tests that rejected rows with a unique ID are read directly from the bucketed table."""

from staffweave.plans import golden
from staffweave.plans.integration import RunFolders, with_id_buckets
from staffweave.plans.rejects import build_rejected_rows
from staffweave.storage import materialize
from tests.support import collect_sorted_rows
from tests.workforces import make_synthetic_exports


def test_only_records_with_duplicate_ids_are_reshuffled(
    spark, folder, tmp_path, monkeypatch
):
    def prefilter_spy(*args):
        candidates_df, unmatched_df = original_prefilter(*args)
        shuffled_rows.extend(collect_sorted_rows(candidates_df, "row_no"))
        return candidates_df, unmatched_df

    shuffled_rows = []
    original_prefilter = golden.sieved
    monkeypatch.setattr(golden, "sieved", prefilter_spy)
    staged = make_synthetic_exports(spark, tmp_path).stored(folder)
    survivors_df = materialize(golden.select_id_survivors(staged))
    bucketed_rejects_df = build_rejected_rows(
        with_id_buckets(staged, RunFolders.under(folder)), survivors_df
    )
    assert collect_sorted_rows(bucketed_rejects_df) == collect_sorted_rows(
        build_rejected_rows(staged, survivors_df)
    )
    assert shuffled_rows == [(0,), (1,), (2,), (3,)]
