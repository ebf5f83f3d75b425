"""Constants and column definitions shared across the library."""

GT_HRIS = "gt_hris"
AC_HRIS = "ac_hris"
PAYROLL = "payroll"
BENEFITS = "benefits"
SOURCES = (GT_HRIS, AC_HRIS, PAYROLL, BENEFITS)

PARENT = "GT"
ACQUIRED = "AC"

# For each HRIS, the column of a reviewed pair that references the source record's row_no.
REVIEW_POINTERS = {GT_HRIS: "hris_row_no", AC_HRIS: "acquired_row_no"}

# Values of dedup_method.
SINGLE_SOURCE = "single_source"
EXACT_ID = "exact_id"
EMAIL_MATCH = "email_match"
FUZZY_NAME = "fuzzy_name"

# Employee attributes common to both HRIS sources, excluding the id.
PERSON_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "department",
    "role",
    "hire_date",
    "country",
    "employment_type",
    "manager_id",
)
PERSONNEL_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "department",
    "role",
    "hire_date",
    "country",
    "employment_type",
    "employment_status",
    "manager_id",
)
TAG_COLUMNS = (
    "company_origin",
    "source_systems",
    "dedup_method",
    "implausible_hire_date",
)
PAY_FIELDS = (
    "base_salary",
    "currency",
    "pay_frequency",
    "bonus_target_pct",
    "effective_date",
)
BENEFIT_FIELDS = (
    "plan_type",
    "coverage_level",
    "enrollment_date",
    "premium_employee",
    "premium_employer",
)

# Map column holding the fields of a source record that are outside the standard schema.
EXTRA_FIELDS = "extra_fields"

# Standard columns of each source after schema alignment.
SOURCE_COLUMNS = {
    GT_HRIS: ("employee_id", *PERSON_FIELDS),
    AC_HRIS: PERSONNEL_COLUMNS,
    PAYROLL: ("employee_id", *PAY_FIELDS, "source"),
    BENEFITS: ("employee_id", *BENEFIT_FIELDS),
}

GOLDEN_COLUMNS = (
    *PERSONNEL_COLUMNS,
    "source_system",
    *TAG_COLUMNS,
    *PAY_FIELDS,
    "salary_usd_annual",
    *BENEFIT_FIELDS,
)

# Column data types after cleaning.
DATE_COLUMNS = ("hire_date", "effective_date", "enrollment_date")
NUMBER_COLUMNS = (
    "base_salary",
    "bonus_target_pct",
    "salary_usd_annual",
    "premium_employee",
    "premium_employer",
)
COLUMN_TYPES = {
    **dict.fromkeys(GOLDEN_COLUMNS, "string"),
    **dict.fromkeys(DATE_COLUMNS, "timestamp_ntz"),
    **dict.fromkeys(NUMBER_COLUMNS, "double"),
    "implausible_hire_date": "boolean",
}
