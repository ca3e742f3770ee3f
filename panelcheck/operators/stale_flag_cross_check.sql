-- Stale-price flags against the company's daily bars inside the flagged calendar quarter.
WITH flags AS (
    WITH p AS (
        SELECT *, CASE WHEN isnan(quarter_end_price) THEN NULL ELSE quarter_end_price END AS px
        FROM quarter_panel
        WHERE ticker IS NOT NULL
    ), c AS (
        SELECT
            *,
            CASE WHEN px IS NOT NULL
                      AND px = lag(px) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no)
                 THEN 0 ELSE 1 END AS starts
        FROM p
    ), r AS (
        SELECT
            *,
            sum(starts) OVER (
                PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
            ) AS run
        FROM c
    ), l AS (
        SELECT *, count(*) OVER (PARTITION BY ticker, run) AS run_length FROM r
    ), f AS (
        SELECT *, row_number() OVER (PARTITION BY ticker, quarter ORDER BY line_no) AS rn
        FROM l
        WHERE run_length >= 3
    )
    SELECT
        line_no, ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
        shares_out_mm, eps_reported, quarter_end_price,
        'STALE_PRICE_FEED' AS exception_type,
        'Quarter-end price unchanged for >= 3 consecutive quarters — likely broken/stale data feed' AS reason
    FROM f
    WHERE rn = 1
), bars AS (
    SELECT DISTINCT ticker, bar_ts, close,
        lpad(CAST(year(timezone(exchange_tz, bar_ts)) AS VARCHAR), 4, '0') || 'Q'
            || CAST(quarter(timezone(exchange_tz, bar_ts)) AS VARCHAR) AS quarter
    FROM price_bars
    WHERE bar_interval = '1d' AND close IS NOT NULL AND NOT isnan(close) AND exchange_tz IS NOT NULL
), per AS (
    SELECT ticker, quarter, count(DISTINCT bar_ts)::BIGINT AS bar_count, count(DISTINCT close)::BIGINT AS distinct_closes
    FROM bars GROUP BY ticker, quarter
)
SELECT f.line_no, f.ticker, f.quarter, coalesce(p.bar_count, 0)::BIGINT AS bar_count,
    coalesce(p.distinct_closes, 0)::BIGINT AS distinct_closes,
    CASE WHEN coalesce(p.bar_count, 0) >= 2 THEN p.distinct_closes = 1 END AS confirmed_stale
FROM flags f
LEFT JOIN per p ON p.ticker = f.ticker AND p.quarter = f.quarter
WHERE regexp_matches(f.quarter, '^[0-9]{4}Q[1-4]$')
