-- uses: fold_rows
SELECT symbol, fold, train_end, test_end,
    max(open_time) FILTER (row_index = train_end - 1) AS last_train_time,
    max(open_time) FILTER (row_index = train_end) AS first_test_time,
    max(open_time) FILTER (row_index = test_end - 1) AS last_test_time
FROM fold_rows
GROUP BY ALL
