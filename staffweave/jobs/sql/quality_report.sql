-- uses: golden_verdicts
WITH verdicts AS (SELECT * FROM golden_verdicts)
{{report_of_verdicts}}
