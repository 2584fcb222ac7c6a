-- Mean-filled features standardised by the population deviation of the filled column.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
f AS (SELECT transaction_id, CASE WHEN isfinite(CAST(amount AS DOUBLE)) THEN CAST(amount AS DOUBLE) END AS amount, CASE WHEN isfinite(CAST(time_since_last_transaction AS DOUBLE)) THEN CAST(time_since_last_transaction AS DOUBLE) END AS time_since_last_transaction, CASE WHEN isfinite(CAST(spending_deviation_score AS DOUBLE)) THEN CAST(spending_deviation_score AS DOUBLE) END AS spending_deviation_score, CASE WHEN isfinite(CAST(velocity_score AS DOUBLE)) THEN CAST(velocity_score AS DOUBLE) END AS velocity_score, CASE WHEN isfinite(CAST(geo_anomaly_score AS DOUBLE)) THEN CAST(geo_anomaly_score AS DOUBLE) END AS geo_anomaly_score,
             CAST(hour(timestamp) AS DOUBLE) AS hour, CAST(isodow(timestamp) - 1 AS DOUBLE) AS day_of_week,
             CAST(month(timestamp) AS DOUBLE) AS month, CAST(quarter(timestamp) AS DOUBLE) AS quarter FROM d),
m AS (SELECT avg(amount) AS m_amount, avg(time_since_last_transaction) AS m_time_since_last_transaction, avg(spending_deviation_score) AS m_spending_deviation_score, avg(velocity_score) AS m_velocity_score, avg(geo_anomaly_score) AS m_geo_anomaly_score, avg(hour) AS m_hour, avg(day_of_week) AS m_day_of_week, avg(month) AS m_month, avg(quarter) AS m_quarter FROM f),
filled AS (SELECT transaction_id, coalesce(amount, m_amount) AS amount, coalesce(time_since_last_transaction, m_time_since_last_transaction) AS time_since_last_transaction, coalesce(spending_deviation_score, m_spending_deviation_score) AS spending_deviation_score, coalesce(velocity_score, m_velocity_score) AS velocity_score, coalesce(geo_anomaly_score, m_geo_anomaly_score) AS geo_anomaly_score, coalesce(hour, m_hour) AS hour, coalesce(day_of_week, m_day_of_week) AS day_of_week, coalesce(month, m_month) AS month, coalesce(quarter, m_quarter) AS quarter FROM f, m),
s AS (SELECT avg(amount) AS a_amount, stddev_pop(amount) AS s_amount, avg(time_since_last_transaction) AS a_time_since_last_transaction, stddev_pop(time_since_last_transaction) AS s_time_since_last_transaction, avg(spending_deviation_score) AS a_spending_deviation_score, stddev_pop(spending_deviation_score) AS s_spending_deviation_score, avg(velocity_score) AS a_velocity_score, stddev_pop(velocity_score) AS s_velocity_score, avg(geo_anomaly_score) AS a_geo_anomaly_score, stddev_pop(geo_anomaly_score) AS s_geo_anomaly_score, avg(hour) AS a_hour, stddev_pop(hour) AS s_hour, avg(day_of_week) AS a_day_of_week, stddev_pop(day_of_week) AS s_day_of_week, avg(month) AS a_month, stddev_pop(month) AS s_month, avg(quarter) AS a_quarter, stddev_pop(quarter) AS s_quarter FROM filled)
SELECT transaction_id, CASE WHEN s_amount = 0 THEN 0.0 ELSE (amount - a_amount) / s_amount END AS amount, CASE WHEN s_time_since_last_transaction = 0 THEN 0.0 ELSE (time_since_last_transaction - a_time_since_last_transaction) / s_time_since_last_transaction END AS time_since_last_transaction, CASE WHEN s_spending_deviation_score = 0 THEN 0.0 ELSE (spending_deviation_score - a_spending_deviation_score) / s_spending_deviation_score END AS spending_deviation_score, CASE WHEN s_velocity_score = 0 THEN 0.0 ELSE (velocity_score - a_velocity_score) / s_velocity_score END AS velocity_score, CASE WHEN s_geo_anomaly_score = 0 THEN 0.0 ELSE (geo_anomaly_score - a_geo_anomaly_score) / s_geo_anomaly_score END AS geo_anomaly_score, CASE WHEN s_hour = 0 THEN 0.0 ELSE (hour - a_hour) / s_hour END AS hour, CASE WHEN s_day_of_week = 0 THEN 0.0 ELSE (day_of_week - a_day_of_week) / s_day_of_week END AS day_of_week, CASE WHEN s_month = 0 THEN 0.0 ELSE (month - a_month) / s_month END AS month, CASE WHEN s_quarter = 0 THEN 0.0 ELSE (quarter - a_quarter) / s_quarter END AS quarter
FROM filled, s
