-- uses: email_survivors
WITH salaries AS (
    SELECT employment_type, salary_usd_annual AS salary FROM email_survivors WHERE salary_usd_annual IS NOT NULL
), boxes AS (
    SELECT employment_type, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.5) AS median,
        quantile_cont(salary, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM salaries GROUP BY employment_type
)
SELECT employment_type, count(*) AS employees, q1, median, q3,
    least(min(salary) FILTER (salary >= lower_fence), q1) AS whisker_low,
    greatest(max(salary) FILTER (salary <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (salary NOT BETWEEN lower_fence AND upper_fence) AS outliers
FROM salaries JOIN boxes USING (employment_type)
GROUP BY employment_type, q1, median, q3
