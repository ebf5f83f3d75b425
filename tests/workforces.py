"""A small synthetic workforce dataset with duplicate and missing IDs and emails, and missing countries."""

import hashlib
from pathlib import Path

from pyspark.sql import SparkSession

from staffweave.jobs.exports import Exports
from tests.support import write_tables


def make_synthetic_exports(
    spark: SparkSession, directory: Path, num_employees: int = 200
) -> Exports:
    def make_hris_row(row_no: int) -> dict:
        return {
            "row_no": row_no,
            "employee_id": {1: "0", 2: None, 3: None}.get(row_no, str(row_no)),
            "first_name": "Sam",
            "last_name": hashlib.sha256(
                bytes(row_no // 2 if row_no < 40 else row_no)
            ).hexdigest()[:12],
            "email": {5: " P4@gt.example", 7: None, 8: None}.get(
                row_no, f"p{row_no}@gt.example"
            ),
            "department": "Sales",
            "hire_date": "2020-03-05",
            "country": None if row_no in (10, 11) else "Peru",
        }

    accounts = [
        {"row_no": row_no, "employee_id": str(employee_id)}
        for row_no, employee_id in enumerate([0, 0, 4, 10, 10, 12, 12, 13])
    ]
    data_dir = write_tables(
        directory / "tables",
        hris_rows=map(make_hris_row, range(num_employees)),
        payroll_rows=[
            {**account, "base_salary": "50000", "currency": "USD"}
            for account in accounts
        ],
        benefit_enrollments=[
            {**account, "plan_type": "Dental"} for account in accounts
        ],
        department_aliases=[("Sales", "Sales")],
    )
    return Exports(spark, data_dir)
