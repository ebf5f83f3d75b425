-- uses: email_survivors
SELECT employee_id, source_system, row_no, benefit_row_no, email, source_systems, dedup_method FROM email_survivors
