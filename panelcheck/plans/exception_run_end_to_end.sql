-- The full run's report: the six rules over the ingested panel, a company's series ordered by quarter then period end.
WITH ingested_panel AS (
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
)
SELECT ticker, quarter, exception_type, reason FROM (
    SELECT
        *,
        'MISSING_FIELD' AS exception_type,
        'Missing value(s) in: [' || concat_ws(', ',
            CASE WHEN revenue_mm IS NULL OR isnan(revenue_mm) THEN '''revenue_mm''' END,
            CASE WHEN net_income_mm IS NULL OR isnan(net_income_mm) THEN '''net_income_mm''' END,
            CASE WHEN total_equity_mm IS NULL OR isnan(total_equity_mm) THEN '''total_equity_mm''' END,
            CASE WHEN total_assets_mm IS NULL OR isnan(total_assets_mm) THEN '''total_assets_mm''' END
        ) || ']' AS reason
    FROM ingested_panel
    WHERE revenue_mm IS NULL OR isnan(revenue_mm)
       OR net_income_mm IS NULL OR isnan(net_income_mm)
       OR total_equity_mm IS NULL OR isnan(total_equity_mm)
       OR total_assets_mm IS NULL OR isnan(total_assets_mm)
)
UNION ALL
SELECT ticker, quarter, exception_type, reason FROM (
    SELECT
        * EXCLUDE (copies),
        'DUPLICATE_ROW' AS exception_type,
        'Duplicate (ticker, quarter) record found in source data' AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY ticker, quarter) AS copies FROM ingested_panel)
    WHERE copies > 1
)
UNION ALL
SELECT ticker, quarter, exception_type, reason FROM (
    WITH s AS (
        SELECT
            *,
            last_value(CASE WHEN isnan(revenue_mm) THEN NULL ELSE revenue_mm END IGNORE NULLS) OVER (
                PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, period_end
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
            ) AS filled
        FROM ingested_panel
        WHERE ticker IS NOT NULL
    ), g AS (
        SELECT *, lag(filled, 4) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, period_end) AS base FROM s
    ), y AS (
        SELECT
            *,
            CASE
                WHEN filled IS NULL OR base IS NULL THEN NULL
                WHEN base = 0 THEN CASE WHEN filled = 0 THEN NULL ELSE sign(filled) * 'inf'::DOUBLE END
                ELSE filled / base
            END - 1 AS revenue_yoy
        FROM g
    ), st AS (
        SELECT
            *,
            count(revenue_yoy) OVER t AS n,
            avg(revenue_yoy) OVER t AS mu,
            stddev_samp(revenue_yoy) OVER t AS sd,
            max(CASE WHEN abs(revenue_yoy) = 'inf'::DOUBLE THEN 1 ELSE 0 END) OVER t AS has_inf
        FROM y
        WINDOW t AS (PARTITION BY ticker)
    )
    SELECT
        ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
        shares_out_mm, eps_reported, quarter_end_price, revenue_yoy,
        'YOY_GROWTH_OUTLIER' AS exception_type,
        'Revenue YoY growth of ' || printf('%.1f', 100 * revenue_yoy)
            || '% is a >3-std-dev outlier vs. this company''s own history' AS reason
    FROM st
    WHERE n >= 4 AND has_inf = 0 AND sd > 0 AND abs(revenue_yoy - mu) > 3 * sd
)
UNION ALL
SELECT ticker, quarter, exception_type, reason FROM (
    SELECT
        *,
        'NEGATIVE_EQUITY_OR_REVENUE' AS exception_type,
        CASE WHEN total_equity_mm < 0
             THEN 'Negative total equity (' || printf('%.1f', total_equity_mm) || 'mm)'
             ELSE 'Negative revenue (' || printf('%.1f', revenue_mm) || 'mm)'
        END AS reason
    FROM ingested_panel
    WHERE (total_equity_mm < 0 AND NOT isnan(total_equity_mm)) OR (revenue_mm < 0 AND NOT isnan(revenue_mm))
)
UNION ALL
SELECT ticker, quarter, exception_type, reason FROM (
    WITH p AS (
        SELECT *, CASE WHEN isnan(quarter_end_price) THEN NULL ELSE quarter_end_price END AS px
        FROM ingested_panel
        WHERE ticker IS NOT NULL
    ), c AS (
        SELECT
            *,
            CASE WHEN px IS NOT NULL
                      AND px = lag(px) OVER (PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, period_end)
                 THEN 0 ELSE 1 END AS starts
        FROM p
    ), r AS (
        SELECT
            *,
            sum(starts) OVER (
                PARTITION BY ticker ORDER BY quarter ASC NULLS LAST, period_end
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
            ) AS run
        FROM c
    ), l AS (
        SELECT *, count(*) OVER (PARTITION BY ticker, run) AS run_length FROM r
    ), f AS (
        SELECT *, row_number() OVER (PARTITION BY ticker, quarter ORDER BY period_end) AS rn
        FROM l
        WHERE run_length >= 3
    )
    SELECT
        ticker, quarter, revenue_mm, net_income_mm, total_equity_mm, total_assets_mm,
        shares_out_mm, eps_reported, quarter_end_price,
        'STALE_PRICE_FEED' AS exception_type,
        'Quarter-end price unchanged for >= 3 consecutive quarters — likely broken/stale data feed' AS reason
    FROM f
    WHERE rn = 1
)
UNION ALL
SELECT ticker, quarter, exception_type, reason FROM (
    WITH c AS (
        SELECT
            *,
            CASE
                WHEN net_income_mm IS NULL OR isnan(net_income_mm) OR shares_out_mm IS NULL OR isnan(shares_out_mm) THEN NULL
                WHEN shares_out_mm = 0 THEN CASE WHEN net_income_mm = 0 THEN NULL ELSE sign(net_income_mm) * 'inf'::DOUBLE END
                ELSE net_income_mm / shares_out_mm
            END AS eps_computed
        FROM ingested_panel
    ), d AS (
        SELECT
            *,
            CASE
                WHEN eps_reported IS NULL OR isnan(eps_reported) OR eps_computed IS NULL THEN NULL
                WHEN abs(eps_computed) = 0 THEN CASE WHEN abs(eps_reported - eps_computed) = 0 THEN NULL ELSE 'inf'::DOUBLE END
                WHEN isnan(abs(eps_reported - eps_computed) / abs(eps_computed)) THEN NULL
                ELSE abs(eps_reported - eps_computed) / abs(eps_computed)
            END AS eps_diff_pct
        FROM c
    )
    SELECT
        *,
        'EPS_RECONCILIATION_MISMATCH' AS exception_type,
        'Reported EPS ' || printf('%.2f', eps_reported) || ' vs. computed ' || printf('%.2f', eps_computed)
            || ' (net income / shares out) — ' || printf('%.1f', 100 * eps_diff_pct) || '% mismatch' AS reason
    FROM d
    WHERE eps_diff_pct > 0.02
)
