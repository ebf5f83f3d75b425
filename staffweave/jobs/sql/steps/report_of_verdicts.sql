-- The end of a statement that has listed verdicts("check", fails): the report, without its free-text description.
SELECT "check", count(*) AS total, count(*) FILTER (NOT fails) AS passed, count(*) FILTER (fails) AS failed,
    round(100 * passed / total, 2) AS pass_rate, if(failed = 0, 'PASS', 'FAIL') AS status
FROM verdicts GROUP BY "check"
