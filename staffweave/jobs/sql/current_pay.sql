-- uses: dated_pay
SELECT * FROM dated_pay WHERE effective_date <= '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, row_no DESC) = 1
