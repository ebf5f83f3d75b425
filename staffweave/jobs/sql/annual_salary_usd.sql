WITH terms AS (
    SELECT *, regexp_replace(base_salary, '[^0-9.-]', '', 'g') AS bare,
        CASE currency WHEN 'USD' THEN 1 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 END::DOUBLE AS rate,
        CASE pay_frequency WHEN 'Annual' THEN 1 WHEN 'Monthly' THEN 12 WHEN 'Bi-Weekly' THEN 26 END AS periods
    FROM payroll_rows
)
SELECT row_no, base_salary, currency, pay_frequency,
    CASE WHEN regexp_full_match(bare, '-?(\d+\.?\d*|\.\d+)') THEN try_cast(bare AS DOUBLE) END AS amount,
    round_even(amount * rate * periods * 100, 0) / 100 AS salary_usd_annual
FROM terms
