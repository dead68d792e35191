SELECT *
FROM {{regional_works}} LEFT JOIN (FROM {{dated_withdrawals}} WHERE year(withdrawal_date) = 2019) USING (works_code)
