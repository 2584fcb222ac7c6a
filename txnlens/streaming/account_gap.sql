-- Time since the sender's previous transaction (order: time, id), in days.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
g AS (SELECT transaction_id, sender_account, timestamp,
             lag(timestamp) OVER (PARTITION BY sender_account ORDER BY timestamp, transaction_id) AS prev_ts,
             time_since_last_transaction AS reported_gap FROM d)
SELECT transaction_id, sender_account, timestamp, prev_ts, (epoch_us(timestamp) - epoch_us(prev_ts)) / 86400000000.0 AS gap_days,
       prev_ts IS NULL AS is_first, reported_gap FROM g
