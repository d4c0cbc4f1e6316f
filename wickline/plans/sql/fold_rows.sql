-- uses: feature_table
WITH sizes AS (
    SELECT symbol, count(*) AS n, greatest(30, n * 60 // 100) AS m, greatest(20, n * 8 // 100) AS s
    FROM feature_table
    GROUP BY symbol
), bounds AS (
    SELECT symbol, fold, m + fold * s AS train_end, least(train_end + s, n) AS test_end
    FROM sizes, unnest([0, 1, 2, 3, 4]) folds(fold)
    WHERE n >= m + 20 AND test_end - train_end >= 10
)
SELECT *, row_index >= train_end AS is_test FROM bounds JOIN feature_table USING (symbol) WHERE row_index < test_end
