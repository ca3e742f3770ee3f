-- Runs of at least 5 consecutive daily bars with exactly the same close; conflicting or absent closes break runs.
WITH b AS (
    SELECT ticker, bar_ts,
        CASE WHEN min(CASE WHEN isnan(close) THEN NULL ELSE close END) = max(CASE WHEN isnan(close) THEN NULL ELSE close END)
             THEN min(CASE WHEN isnan(close) THEN NULL ELSE close END) END AS close
    FROM price_bars
    WHERE bar_interval = '1d'
    GROUP BY ticker, bar_ts
), c AS (
    SELECT *, CASE WHEN close IS NOT NULL AND close = lag(close) OVER (PARTITION BY ticker ORDER BY bar_ts) THEN 0 ELSE 1 END AS starts
    FROM b
), r AS (
    SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY bar_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM c
)
SELECT ticker, min(bar_ts) AS run_start, max(bar_ts) AS run_end, count(*)::BIGINT AS run_length, any_value(close) AS close
FROM r
GROUP BY ticker, run
HAVING count(*) >= 5 AND any_value(close) IS NOT NULL
