-- Without offending_value, whose format is Spark's own.
-- uses: golden_verdicts
SELECT "check", employee_id, company_origin, department FROM golden_verdicts WHERE fails
