-- (x - median) / IQR of the finite values (IQR 0 -> 1) of the continuous features.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
med AS (SELECT quantile_cont(time_since_last_transaction, 0.5) AS m FROM d WHERE NOT is_fraud AND time_since_last_transaction IS NOT NULL AND NOT isnan(time_since_last_transaction)),
g AS (SELECT transaction_id, CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN 1 ELSE 0 END AS is_first_transaction,
             CASE WHEN time_since_last_transaction IS NULL OR isnan(time_since_last_transaction) THEN (SELECT m FROM med) ELSE time_since_last_transaction END AS gap_filled
      FROM d),
b AS (SELECT *, CASE WHEN gap_filled IS NULL OR isnan(gap_filled) OR gap_filled < 0 OR gap_filled = 'inf'::DOUBLE THEN 'nan'
                     WHEN gap_filled < 30 THEN 'recent' WHEN gap_filled < 180 THEN 'moderate' WHEN gap_filled < 365 THEN 'dormant'
                     ELSE 'long_dormant' END AS dormancy_bucket FROM g),
r AS (SELECT d.transaction_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, CASE WHEN amount IS NOT NULL AND NOT isnan(amount) AND amount > -1 THEN ln(1 + amount) END AS amount_log,
             b.gap_filled AS time_since_last_transaction, spending_deviation_score, CAST(velocity_score AS DOUBLE) AS velocity_score,
             geo_anomaly_score, CAST(count(*) OVER (PARTITION BY ip_address) AS DOUBLE) AS ip_freq
      FROM d JOIN b USING (transaction_id)),
p_amount AS (SELECT quantile_cont(amount, 0.5) AS med, CASE WHEN quantile_cont(amount, 0.75) = quantile_cont(amount, 0.25) THEN 1.0
       ELSE quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) END AS sc FROM r WHERE isfinite(amount)),
p_amount_log AS (SELECT quantile_cont(amount_log, 0.5) AS med, CASE WHEN quantile_cont(amount_log, 0.75) = quantile_cont(amount_log, 0.25) THEN 1.0
       ELSE quantile_cont(amount_log, 0.75) - quantile_cont(amount_log, 0.25) END AS sc FROM r WHERE isfinite(amount_log)),
p_time_since_last_transaction AS (SELECT quantile_cont(time_since_last_transaction, 0.5) AS med, CASE WHEN quantile_cont(time_since_last_transaction, 0.75) = quantile_cont(time_since_last_transaction, 0.25) THEN 1.0
       ELSE quantile_cont(time_since_last_transaction, 0.75) - quantile_cont(time_since_last_transaction, 0.25) END AS sc FROM r WHERE isfinite(time_since_last_transaction)),
p_spending_deviation_score AS (SELECT quantile_cont(spending_deviation_score, 0.5) AS med, CASE WHEN quantile_cont(spending_deviation_score, 0.75) = quantile_cont(spending_deviation_score, 0.25) THEN 1.0
       ELSE quantile_cont(spending_deviation_score, 0.75) - quantile_cont(spending_deviation_score, 0.25) END AS sc FROM r WHERE isfinite(spending_deviation_score)),
p_velocity_score AS (SELECT quantile_cont(velocity_score, 0.5) AS med, CASE WHEN quantile_cont(velocity_score, 0.75) = quantile_cont(velocity_score, 0.25) THEN 1.0
       ELSE quantile_cont(velocity_score, 0.75) - quantile_cont(velocity_score, 0.25) END AS sc FROM r WHERE isfinite(velocity_score)),
p_geo_anomaly_score AS (SELECT quantile_cont(geo_anomaly_score, 0.5) AS med, CASE WHEN quantile_cont(geo_anomaly_score, 0.75) = quantile_cont(geo_anomaly_score, 0.25) THEN 1.0
       ELSE quantile_cont(geo_anomaly_score, 0.75) - quantile_cont(geo_anomaly_score, 0.25) END AS sc FROM r WHERE isfinite(geo_anomaly_score)),
p_ip_freq AS (SELECT quantile_cont(ip_freq, 0.5) AS med, CASE WHEN quantile_cont(ip_freq, 0.75) = quantile_cont(ip_freq, 0.25) THEN 1.0
       ELSE quantile_cont(ip_freq, 0.75) - quantile_cont(ip_freq, 0.25) END AS sc FROM r WHERE isfinite(ip_freq))
SELECT transaction_id, (amount - p_amount.med) / p_amount.sc AS amount, (amount_log - p_amount_log.med) / p_amount_log.sc AS amount_log, (time_since_last_transaction - p_time_since_last_transaction.med) / p_time_since_last_transaction.sc AS time_since_last_transaction, (spending_deviation_score - p_spending_deviation_score.med) / p_spending_deviation_score.sc AS spending_deviation_score, (velocity_score - p_velocity_score.med) / p_velocity_score.sc AS velocity_score, (geo_anomaly_score - p_geo_anomaly_score.med) / p_geo_anomaly_score.sc AS geo_anomaly_score, (ip_freq - p_ip_freq.med) / p_ip_freq.sc AS ip_freq
FROM r, p_amount, p_amount_log, p_time_since_last_transaction, p_spending_deviation_score, p_velocity_score, p_geo_anomaly_score, p_ip_freq
