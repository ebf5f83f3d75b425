"""Tests for staged survivorship: golden records stay bucketed by employee ID unless they share an email address."""

from staffweave.plans.golden import (
    select_email_survivors,
    select_id_survivors,
    tag_fuzzy_matches,
    workforce,
)
from staffweave.plans.integration import (
    RunFolders,
    stage_golden,
    stage_review_pairs,
    stage_survivors,
)
from staffweave.plans.matching import find_same_month_matches
from tests.support import collect_sorted_rows
from tests.workforces import make_synthetic_exports


def test_deduplicating_only_shared_emails_matches_full_deduplication(
    spark, folder, tmp_path
):
    staged = make_synthetic_exports(spark, tmp_path).stored(folder)
    folders = RunFolders.under(folder)
    survivors = stage_survivors(staged, folders)
    assert collect_sorted_rows(survivors.sharers, "row_no") == [(4,), (5,), (7,), (8,)]
    pairs = stage_review_pairs(survivors, folders)
    assert collect_sorted_rows(pairs) == collect_sorted_rows(
        find_same_month_matches(workforce(staged.employees))
    )
    golden = stage_golden(survivors, pairs, folders)
    assert collect_sorted_rows(golden) == collect_sorted_rows(
        tag_fuzzy_matches(select_email_survivors(select_id_survivors(staged)), pairs),
        *golden.columns
    )
    assert len(set(collect_sorted_rows(golden, "dedup_method"))) == 4
