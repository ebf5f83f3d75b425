-- uses: email_survivors
SELECT country, band, count(*) AS employees, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (
    SELECT country,
        CASE
            WHEN salary_usd_annual IS NULL THEN 'none'
            WHEN salary_usd_annual < 15000 THEN 'below_range'
            WHEN salary_usd_annual < 50000 THEN '15k_50k'
            WHEN salary_usd_annual < 100000 THEN '50k_100k'
            WHEN salary_usd_annual < 200000 THEN '100k_200k'
            WHEN salary_usd_annual <= 2000000 THEN '200k_2m'
            ELSE 'above_range'
        END AS band
    FROM email_survivors
)
GROUP BY country, band
