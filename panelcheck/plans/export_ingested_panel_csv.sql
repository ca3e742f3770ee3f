-- The ingested panel read back from its CSV delivery file, unchanged.
WITH bt AS (SELECT DISTINCT ticker FROM basket),
inc AS (SELECT * FROM income_items WHERE ticker IN (SELECT ticker FROM bt)),
bal AS (SELECT * FROM balance_items WHERE ticker IN (SELECT ticker FROM bt)),
lines AS (SELECT * FROM inc UNION ALL SELECT * FROM bal),
failed AS (
    SELECT DISTINCT ticker FROM lines
    WHERE item IN ('Total Revenue', 'Net Income', 'Diluted EPS', 'Basic EPS', 'Stockholders Equity', 'Total Assets')
      AND value IS NOT NULL
      AND trim(value, E' \t\n\r\f\v') <> 'NaN'
      AND NOT regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
),
good_inc AS (SELECT * FROM inc WHERE ticker NOT IN (SELECT ticker FROM failed)),
vi AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM good_inc
),
vb AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(value, E' \t\n\r\f\v'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN CAST(trim(value, E' \t\n\r\f\v') AS DOUBLE) END AS parsed
    FROM bal WHERE ticker NOT IN (SELECT ticker FROM failed)
),
pi AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY received_at DESC, parsed DESC NULLS LAST) AS rn
    FROM vi
),
pb AS (
    SELECT ticker, period_end, item, parsed,
        row_number() OVER (PARTITION BY ticker, period_end, item ORDER BY received_at DESC, parsed DESC NULLS LAST) AS rn
    FROM vb
),
diluted AS (SELECT DISTINCT ticker FROM good_inc WHERE item = 'Diluted EPS'),
ip AS (
    SELECT k.ticker, k.period_end,
        max(CASE WHEN p.item = 'Total Revenue' THEN p.parsed END) AS revenue,
        max(CASE WHEN p.item = 'Net Income' THEN p.parsed END) AS net_income,
        max(CASE WHEN p.item = 'Diluted EPS' THEN p.parsed END) AS diluted,
        max(CASE WHEN p.item = 'Basic EPS' THEN p.parsed END) AS basic,
        bool_or(d.ticker IS NOT NULL) AS has_diluted
    FROM (SELECT DISTINCT ticker, period_end FROM good_inc) k
    LEFT JOIN pi p ON p.ticker = k.ticker AND p.period_end = k.period_end AND p.rn = 1
    LEFT JOIN diluted d ON d.ticker = k.ticker
    GROUP BY k.ticker, k.period_end
),
bp AS (
    SELECT ticker, period_end,
        max(CASE WHEN item = 'Stockholders Equity' THEN parsed END) AS equity,
        max(CASE WHEN item = 'Total Assets' THEN parsed END) AS assets
    FROM pb WHERE rn = 1 GROUP BY ticker, period_end
),
sh AS (
    SELECT ticker, CASE WHEN sh <> 0 THEN sh / 1e6 END AS shares_out_mm FROM (
        SELECT ticker, sh, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, sh DESC NULLS LAST) AS rn
        FROM (SELECT ticker, fetched_at, CASE WHEN isnan(shares_outstanding) THEN NULL ELSE shares_outstanding END AS sh
              FROM company_info WHERE ticker IN (SELECT ticker FROM bt))
    ) WHERE rn = 1
),
bars AS (
    SELECT ticker, timezone(exchange_tz, bar_ts) AS local_ts, max(close) AS close
    FROM price_bars
    WHERE ticker IN (SELECT ticker FROM bt)
      AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND exchange_tz IS NOT NULL
      AND bar_ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    GROUP BY ALL
),
px AS (
    SELECT k.ticker, k.period_end, b.close AS price
    FROM (SELECT ticker, period_end, CAST(period_end AS TIMESTAMP) AS t FROM ip) k
    ASOF LEFT JOIN bars b ON k.ticker = b.ticker AND k.t >= b.local_ts
)
SELECT ip.ticker, ip.period_end,
    lpad(CAST(year(ip.period_end) AS VARCHAR), 4, '0') || 'Q' || CAST(quarter(ip.period_end) AS VARCHAR) AS quarter,
    ip.revenue / 1e6 AS revenue_mm,
    ip.net_income / 1e6 AS net_income_mm,
    bp.equity / 1e6 AS total_equity_mm,
    bp.assets / 1e6 AS total_assets_mm,
    sh.shares_out_mm,
    CASE WHEN NOT ip.has_diluted OR coalesce(ip.diluted = 0, false) THEN ip.basic ELSE ip.diluted END AS eps_reported,
    px.price AS quarter_end_price
FROM ip
LEFT JOIN bp ON bp.ticker = ip.ticker AND bp.period_end = ip.period_end
LEFT JOIN sh ON sh.ticker = ip.ticker
LEFT JOIN px ON px.ticker = ip.ticker AND px.period_end = ip.period_end
