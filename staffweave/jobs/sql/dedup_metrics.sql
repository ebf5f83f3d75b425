-- uses: reject_files, golden_employees, ghost_payroll_report
UNPIVOT (
    SELECT
        (SELECT count(*) FROM unify_employees) AS unified_rows,
        (SELECT count(*) FROM reject_files WHERE flag_reason = 'Missing department') AS missing_department,
        (SELECT count(*) FROM reject_files WHERE flag_reason = 'Missing country') AS missing_country,
        (SELECT count(department || country) FROM unify_employees) - (SELECT count(*) FROM id_survivors) AS removed_by_id,
        (SELECT count(*) FROM id_survivors) - (SELECT count(*) FROM email_survivors) AS removed_by_email,
        (SELECT count(*) FROM golden_employees) AS golden_rows,
        (
            SELECT count(*) FROM (
                SELECT email_key FROM id_survivors JOIN email_keys USING (email) GROUP BY ALL HAVING count(*) > 1
            )
        ) AS duplicate_email_keys,
        (SELECT count(*) FROM stage_payroll) - (SELECT count(*) FROM dedup_payroll) AS payroll_removed,
        (SELECT count(*) FROM ghost_payroll_report) AS ghosts,
        (SELECT count(*) FROM probable_match_review) AS review_pairs
) ON COLUMNS(*) INTO NAME metric VALUE value
