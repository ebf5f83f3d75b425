"""Read source system exports stored as Parquet tables in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_PERSONNEL_COLUMNS_DDL = (
    "employee_id string, first_name string, last_name string, email string, department string, job_title string, "
    "hire_date string, country string, employment_type string, manager_id string"
)

SCHEMAS = {
    "hris_rows": f"row_no bigint, {_PERSONNEL_COLUMNS_DDL}",
    "acquired_records": (
        "row_no bigint, employee struct<identifier: string>, "
        "name struct<first: string, last: string, `full`: string>, contact struct<email: string>, "
        "assignment struct<department: string, role: string, location: string, hire_timestamp: string>, "
        "employment struct<type: string, status: string>, manager struct<employee_id: string>"
    ),
    "payroll_rows": (
        "row_no bigint, employee_id string, base_salary string, currency string, pay_frequency string, "
        "bonus_target_pct double, effective_date string, source string"
    ),
    "benefit_enrollments": (
        "row_no bigint, employee_id string, plan_type string, coverage_level string, enrollment_date string, "
        "premium_employee string, premium_employer string"
    ),
    "hris_changes": (
        f"change_id bigint, changed_at timestamp_ntz, recorded_at timestamp_ntz, change_type string, {_PERSONNEL_COLUMNS_DDL}"
    ),
    "match_reviews": (
        "review_id bigint, hris_row_no bigint, acquired_row_no bigint, same_person boolean, reviewed_at timestamp_ntz"
    ),
    "source_files": "file_id bigint, source_system string, file_path string, received_at timestamp_ntz, content binary",
    "department_aliases": "spelling string, department string",
}

# Table name prefix for the four source systems' second export, taken one quarter later.
LATER_EXPORT_PREFIX = "later_"
SCHEMAS |= {
    LATER_EXPORT_PREFIX + name: SCHEMAS[name]
    for name in ("hris_rows", "acquired_records", "payroll_rows", "benefit_enrollments")
}


@dataclass(frozen=True)
class SourceTables:
    """A folder containing `<name>.parquet` for each table in `SCHEMAS`. Read a table with `tables["hris_rows"]`."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
