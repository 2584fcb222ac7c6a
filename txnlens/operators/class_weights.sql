-- Balanced class weights N / (K * n_c).
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT is_fraud, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM d GROUP BY is_fraud
