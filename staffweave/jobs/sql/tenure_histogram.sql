-- uses: email_survivors
WITH tenures AS (
    SELECT floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(hire_date)) / 86400e6)::BIGINT AS d
    FROM email_survivors WHERE hire_date IS NOT NULL
), bins AS (
    SELECT unnest(range(1, 31))::INT AS bin, min(d) AS low, max(d) AS high,
        low / 365.25 - if(low = high, 0.5, 0) AS start, if(low = high, 1, (high - low) / 365.25) / 30 AS width
    FROM tenures HAVING count(*) > 0
)
SELECT bin, start + (bin - 1) * width AS years_from, start + bin * width AS years_to, count(d) AS employees
FROM bins LEFT JOIN tenures ON bin = if(low = high, 16, least(1 + 30 * (d - low) // greatest(high - low, 1), 30))
GROUP BY ALL
