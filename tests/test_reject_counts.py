"""Tests that reject counts are computed without building the rejected rows."""

from staffweave.plans.golden import select_id_survivors
from staffweave.plans.rejects import count_rejects, build_rejected_rows
from staffweave.session import session_settings
from staffweave.storage import materialize
from tests.support import get_executed_plan, collect_sorted_rows
from tests.workforces import make_synthetic_exports


def test_count_rejects_scans_enrollments_once(spark, folder, tmp_path):
    staged = make_synthetic_exports(spark, tmp_path).stored(folder)
    rejected_df = build_rejected_rows(staged, materialize(select_id_survivors(staged)))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        counts_df = count_rejects(staged)
        assert get_executed_plan(counts_df).count("processed/benefits") == 1
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        rejected_df.groupBy("flag_reason", "employee_id").count()
    )
