-- ln(1 + amount) with the mean and sample skewness of its finite values.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
a AS (SELECT transaction_id, CASE WHEN amount IS NOT NULL AND NOT isnan(amount) AND amount > -1 THEN ln(1 + amount) END AS amount_log FROM d)
SELECT transaction_id, amount_log,
       (SELECT avg(amount_log) FROM a WHERE isfinite(amount_log)) AS amount_log_mean,
       (SELECT skewness(amount_log) FROM a WHERE isfinite(amount_log)) AS amount_log_skew
FROM a
