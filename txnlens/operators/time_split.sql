-- Earlier 80 % of distinct transactions (order: time, then id) train, the rest test.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
i AS (SELECT transaction_id, row_number() OVER (ORDER BY timestamp, transaction_id) - 1 AS row_index, count(*) OVER () AS n FROM d)
SELECT transaction_id, row_index, CASE WHEN row_index < floor(n * 4 / 5) THEN 'train' ELSE 'test' END AS split FROM i
