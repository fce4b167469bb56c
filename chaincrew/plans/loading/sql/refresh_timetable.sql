WITH ready AS (
    SELECT 'plays' AS dataset, season, game_id, time_of_day::TIMESTAMPTZ AS ready FROM distinct_plays
    UNION ALL
    SELECT 'charting', season, game_id, date_pulled FROM (SELECT DISTINCT * FROM looks)
), ticks AS (
    SELECT unnest(range(date_trunc('day', min(ready)), max(ready) + INTERVAL 200 DAY,
        INTERVAL 5 MINUTE)) AS run_at
    FROM ready
), runs AS (
    SELECT run_at, timezone('America/Sao_Paulo', run_at) AS clock, CASE
        WHEN month(clock) BETWEEN 3 AND 8 THEN NULL
        WHEN isodow(clock) IN (2, 5, 6, 7) AND hour(clock) NOT BETWEEN 6 AND 16
            AND minute(clock) IN (0, 20, 40) THEN 'plays'
        WHEN isodow(clock) IN (3, 4) AND hour(clock) NOT BETWEEN 3 AND 20
            AND minute(clock) = 45 THEN 'charting'
    END AS dataset
    FROM ticks
)
SELECT ready.dataset, season, run_at, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
    avg(epoch_us(run_at) - epoch_us(ready)) / 1e6 AS mean_wait,
    max(epoch_us(run_at) - epoch_us(ready)) / 1e6 AS max_wait
FROM ready ASOF LEFT JOIN runs ON ready.dataset = runs.dataset AND ready <= run_at
GROUP BY ALL
