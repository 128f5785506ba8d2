WITH RECURSIVE queue AS (
    SELECT version_id, ticker, horizon, trained_at, mae, r2,
           row_number() OVER (PARTITION BY ticker, horizon ORDER BY trained_at, version_id) AS turn
    FROM model_versions LEFT JOIN {{version_errors}} USING (version_id)
), reigns AS (
    SELECT DISTINCT ticker, horizon, 0::BIGINT AS turn, NULL::STRUCT(id BIGINT, mae DOUBLE, r2 DOUBLE) AS champion
    FROM queue
    UNION ALL
    SELECT queue.ticker, queue.horizon, queue.turn,
           CASE WHEN r2 IS NOT NULL AND (champion IS NULL OR mae <= 0.99 * champion.mae AND r2 >= champion.r2 + 0.05)
                THEN {'id': version_id, 'mae': mae, 'r2': r2} ELSE champion END
    FROM reigns
    JOIN queue ON queue.ticker = reigns.ticker AND queue.horizon = reigns.horizon AND queue.turn = reigns.turn + 1
)
SELECT version_id, ticker, horizon, trained_at, mae, r2,
       CASE WHEN r2 IS NULL THEN 'unscored' WHEN champion.id = version_id THEN 'promoted' ELSE 'rolled_back' END
           AS decision,
       champion.id AS champion_id
FROM queue JOIN reigns USING (ticker, horizon, turn)
