"""Synthetic source rows that cover edge cases in the business rules."""

from datetime import datetime


def make_hris_row(row_no: int, employee_id: str | None, **fields) -> dict:
    return {
        "row_no": row_no,
        "employee_id": employee_id,
        "first_name": f"first{row_no}",
        "email": f"p{row_no}@odd.example",
        "department": "ENG-01",
        "job_title": "Tester",
        "country": "Kenya",
        **fields,
    }


def make_acquired_record(
    row_no: int,
    identifier: str | None,
    first_name: str,
    email: str | None,
    hire_timestamp: str | None = None,
) -> dict:
    return {
        "row_no": row_no,
        "employee": {"identifier": identifier},
        "name": {"first": first_name},
        "contact": {"email": email},
        "assignment": {
            "department": "legal",
            "location": "Kenya",
            "hire_timestamp": hire_timestamp,
        },
    }


def pay(
    row_no: int,
    employee_id: str,
    base_salary: str,
    effective_date: str | None,
    source: str | None = "GT",
) -> dict:
    salary_fields = {
        "base_salary": base_salary,
        "currency": "USD",
        "pay_frequency": "Annual",
        "effective_date": effective_date,
    }
    return {
        "row_no": row_no,
        "employee_id": employee_id,
        "source": source,
        **salary_fields,
    }


def make_change_event(
    change_id: int, day: int, change_type: str | None, employee_id: str | None, **fields
) -> dict:
    event_time = datetime(2025, 11, day)
    record = (
        {"employee_id": employee_id}
        if change_type == "leave"
        else make_hris_row(0, employee_id, **fields)
    )
    return {
        **record,
        "change_id": change_id,
        "changed_at": event_time,
        "recorded_at": event_time,
        "change_type": change_type,
    }


NEAR_DUPLICATE_NAME = "wilhelmina featherstone"

# Negative row numbers and ids sort these rows before all others in their table.
EDGE_CASE_ROWS = {
    "hris_rows": [
        # The null-id row that survives deduplication and has a fuzzy match, then all-null and all-blank rows.
        make_hris_row(
            -30, "pending", first_name=NEAR_DUPLICATE_NAME, hire_date="2020-01-01"
        ),
        {"row_no": -29},
        make_hris_row(
            -28,
            "",
            first_name=" ",
            email="",
            department=" ",
            country="",
            hire_date="",
            manager_id="",
        ),
        # Hire dates on both sides of the 30-day window limit and of a month boundary.
        make_hris_row(
            -27,
            "880001",
            first_name=NEAR_DUPLICATE_NAME + "s",
            hire_date="2020-01-01T06:00:00",
        ),
        make_hris_row(
            -26,
            "880002",
            last_name=NEAR_DUPLICATE_NAME,
            first_name=None,
            hire_date="2020-01-31T18:00:00",
        ),
        make_hris_row(
            -25,
            "880003",
            first_name=NEAR_DUPLICATE_NAME.upper(),
            hire_date="2020-02-01",
        ),
        # An id whose first record is rejected, one with only rejected records, and one that is too long.
        make_hris_row(-24, "880004", department="astrology"),
        make_hris_row(-23, "E880 004", job_title='a "quoted",\r\ntitle', email=None),
        make_hris_row(-22, "880005", country=None, manager_id="880006"),
        make_hris_row(-21, "00880006", manager_id="880006", hire_date="2031-01-01"),
        # A reporting cycle through an employee missing from the golden table, and a self-referencing manager id.
        make_hris_row(-20, "880006", manager_id="880005"),
        make_hris_row(-19, "880007", manager_id="880007", email=" Shared@odd.example"),
        make_hris_row(
            -18, "880008", manager_id="880005", email="trailing@odd.example\n"
        ),
    ],
    "acquired_records": [
        {"row_no": -30},
        make_acquired_record(-29, None, "nameless", "p-21@odd.example"),
        make_acquired_record(-28, "880001", "twin", "shared@odd.example\t"),
        make_acquired_record(
            -27,
            "880002",
            NEAR_DUPLICATE_NAME,
            "own@odd.example",
            "2020-01-31T23:30:00-01:00",
        ),
    ],
    "payroll_rows": [
        {"row_no": -30},
        pay(-29, "none", "70000", "2020-01-01"),
        pay(-28, "880001", "TBD", "2024-01-01"),
        pay(-27, "880001", "15000", "2026-01-01", source=None),
        pay(-26, "880001", "99000", "2026-01-01T00:00:01"),
        pay(-25, "880001", "60000", "2024-01-01", source="AC"),
        pay(-24, "880001", "61000", "1/1/2024", source="AC"),
        pay(-23, "880002", "2000000", None),
        pay(-22, "880005", "-5", "2020-01-01"),
        pay(-21, "880007", "50000", "2020-01-01"),
    ],
    "benefit_enrollments": [
        {"row_no": -30},
        {"row_no": -29, "employee_id": "none", "plan_type": "PPO"},
        {"row_no": -28, "employee_id": "880001", "enrollment_date": "2020-01-01"},
        {
            "row_no": -27,
            "employee_id": "880001",
            "plan_type": "HMO",
            "enrollment_date": "2019-12-31T23:00:00",
        },
        {
            "row_no": -26,
            "employee_id": "880001",
            "plan_type": "HMO",
            "premium_employee": "1e2",
        },
    ],
    "hris_changes": [
        make_change_event(-30, 3, "leave", "880001"),
        make_change_event(-29, 2, "update", "880001", country="Japan"),
        make_change_event(-28, 4, "leave", "880002"),
        make_change_event(
            -27, 4, None, "880002", department=None, job_title=None, country=None
        ),
        make_change_event(-26, 1, "leave", "880050"),
        make_change_event(
            -25,
            2,
            "hire",
            "880050",
            first_name=NEAR_DUPLICATE_NAME,
            hire_date="2020-01-15",
        ),
        make_change_event(
            -24,
            2,
            "hire",
            "880051",
            first_name=NEAR_DUPLICATE_NAME,
            hire_date="2020-01-16",
        ),
        make_change_event(
            -24,
            2,
            "hire",
            "880051",
            first_name=NEAR_DUPLICATE_NAME,
            hire_date="2020-01-16",
        ),
        make_change_event(-23, 5, "leave", "880003"),
        make_change_event(-22, 6, "Leave", "880003"),
        make_change_event(-21, 7, "leave", None),
    ],
    "match_reviews": [
        (-30, -27, -28, True, None),
        (-29, -27, -28, False, datetime(2025, 11, 1)),
        (-28, -26, -27, True, datetime(2025, 11, 1)),
        (-27, -25, -27, True, datetime(2025, 11, 1)),
        (-26, -25, -27, None, None),
        (-25, -999, -27, True, datetime(2025, 11, 1)),
        (-24, -29, -30, True, datetime(2025, 11, 1)),
    ],
}
