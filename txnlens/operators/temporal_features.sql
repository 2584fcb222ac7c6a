-- Calendar parts of each distinct transaction in UTC.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT transaction_id, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(month(timestamp) AS INTEGER) AS month, CAST(quarter(timestamp) AS INTEGER) AS quarter,
       CASE WHEN isodow(timestamp) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(timestamp) IN (0, 1, 2, 3, 4, 5, 22, 23) THEN 1 ELSE 0 END AS is_high_risk_hour,
       strftime(timestamp, '%A') AS day_name, strftime(timestamp, '%B') AS month_name
FROM d
