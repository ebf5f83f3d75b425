"""Test that streaming jobs match batch results despite late data, duplicates and micro-batch replay after a crash."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staffweave.jobs.catalog import all_jobs
from staffweave.jobs.exports import Exports
from staffweave.jobs.sql import list_sql_jobs
from staffweave.model import GT_HRIS
from staffweave.plans.changes import EmployeeStore
from staffweave.storage import OutputFolder
from staffweave.streaming import changes, intake, monitors, queries
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def exports(spark, odd_dir) -> Exports:
    return Exports(spark, odd_dir)


@pytest.fixture
def deliver(spark, folder, monkeypatch):
    """Feed a job one micro-batch at a time, injecting one crash after batch 1 is written but before it is committed."""
    pending_errors = [RuntimeError("a crash made up for the test")]

    def start_with_crash(stream, write_batch, *args):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return queries.start(stream, write_then_crash, *args)

    for module in (changes, intake, monitors):
        monkeypatch.setattr(module, "start", start_with_crash)

    def feed_batches(job, first_batch, second_batch) -> None:
        input_dir = str(Path(folder.path, "inbox"))

        def process_available() -> None:
            job.start(
                spark.readStream.schema(first_batch.schema).parquet(input_dir)
            ).awaitTermination()

        first_batch.write.parquet(input_dir)
        process_available()
        second_batch.write.mode("append").parquet(input_dir)
        with pytest.raises(StreamingQueryException, match="made up"):
            process_available()
        process_available()

    return feed_batches


@pytest.fixture
def late_and_repeated(exports):
    """Split the change feed into two out-of-order batches, newer changes first, that overlap in November."""
    feed = exports.tables["hris_changes"]
    return feed.filter("date(changed_at) >= '2025-11-03'"), feed.filter(
        "month(changed_at) < 12"
    )


def test_change_cleaner_matches_batch(
    exports, folder, deliver, late_and_repeated, odd_dir
):
    cleaner = changes.ChangeCleaner(folder, exports.taxonomy)
    deliver(cleaner, *late_and_repeated)
    assert_matches_sql(cleaner.read(), "stream_clean_changes", odd_dir)
    assert (
        folder.read_table(changes.ACCEPTED).filter("flag_reason IS NOT NULL").isEmpty()
    )


def test_employee_updater_matches_batch(
    exports, folder, deliver, late_and_repeated, odd_dir
):
    updater = changes.EmployeeUpdater(folder, exports.taxonomy)
    updater.store.initialize(exports.roster(GT_HRIS))
    deliver(updater, *late_and_repeated)
    assert_matches_sql(updater.store.read(), "upsert_hris_changes", odd_dir)
    null_id_changes = exports.changes().filter("employee_id IS NULL")
    assert set(collect_sorted_rows(updater.store.set_aside(), "change_id")) == set(
        collect_sorted_rows(null_id_changes, "change_id")
    )


def test_daily_quality_matches_batch(
    exports, folder, deliver, late_and_repeated, odd_dir
):
    monitor = monitors.DailyQualityMonitor(folder, exports.taxonomy)
    deliver(monitor, *late_and_repeated)
    assert_matches_sql(monitor.days.read(), "stream_daily_quality", odd_dir)


def test_email_collisions_match_batch(
    exports, folder, deliver, late_and_repeated, odd_dir
):
    monitor = monitors.EmailCollisionMonitor(folder, exports.tables["hris_rows"])
    deliver(monitor, *late_and_repeated)
    assert_matches_sql(monitor.collisions.read(), "stream_email_collisions", odd_dir)


def test_ghost_alerts_match_batch_with_out_of_order_rows(
    exports, folder, deliver, odd_dir
):
    monitor = monitors.GhostEmployeeMonitor(folder, exports.employees(GT_HRIS))
    payroll = exports.tables["payroll_rows"]
    deliver(monitor, payroll.filter("row_no > 500"), payroll.filter("row_no <= 500"))
    assert_matches_sql(monitor.alerts.read(), "stream_ghost_alerts", odd_dir)


def test_file_ingestor_matches_batch_readers(exports, folder, deliver):
    files = exports.tables["source_files"]
    deliver(
        intake.FileIngestor(folder),
        files.filter("file_id > 6"),
        files.filter("file_id <= 6"),
    )
    ingested = intake.IngestedFiles.parse(files).stored()
    for source in intake.SOURCES:
        loaded = folder.read_table(source).drop("batch")
        expected = ingested.records(source)
        assert sorted(loaded.collect()) == sorted(expected.collect())


@pytest.mark.parametrize(
    "job", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_interrupted_job_resumes_on_rerun(spark, odd_dir, folder, monkeypatch, job):
    def write_or_fail(self, name, text, original_write=OutputFolder.write_text):
        if name.startswith("_received-1"):
            raise RuntimeError("a stop made up for the test")
        original_write(self, name, text)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(OutputFolder, "write_text", write_or_fail)
        all_jobs()[job](spark, odd_dir, folder.path)
    resumed = all_jobs()[job](spark, odd_dir, folder.path)
    if job in list_sql_jobs():
        assert_matches_sql(resumed, job, odd_dir)
    else:
        assert collect_sorted_rows(resumed) == collect_sorted_rows(
            all_jobs()[job](spark, odd_dir)
        )


def test_upsert_is_idempotent_for_table_and_quarantined_rows(spark, odd_dir, folder):
    def run_upsert():
        return collect_sorted_rows(
            all_jobs()["upsert_hris_changes"](spark, odd_dir, folder.path)
        ), collect_sorted_rows(store.set_aside())

    store = EmployeeStore(folder)
    first_result = run_upsert()
    assert all(first_result) and run_upsert() == first_result
