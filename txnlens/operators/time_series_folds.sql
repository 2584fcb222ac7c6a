-- Expanding-window folds over blocks floor(i * 6 / N) of the time order.
WITH d AS (SELECT * FROM txn_log QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
i AS (SELECT transaction_id, row_number() OVER (ORDER BY timestamp, transaction_id) - 1 AS idx, count(*) OVER () AS n FROM d),
b AS (SELECT transaction_id, CAST(floor(idx * 6 / n) AS INTEGER) AS blk FROM i),
f AS (SELECT * FROM range(1, 6) t(fold))
SELECT transaction_id, CAST(fold AS INTEGER) AS fold, CASE WHEN blk = fold THEN 'test' ELSE 'train' END AS role
FROM b JOIN f ON blk <= fold ORDER BY transaction_id, fold
