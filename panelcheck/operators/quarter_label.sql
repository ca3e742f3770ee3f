-- Calendar quarter of each statement period end, marking companies with two period ends in one quarter.
WITH p AS (
    SELECT DISTINCT ticker, period_end,
        lpad(CAST(year(period_end) AS VARCHAR), 4, '0') || 'Q' || CAST(quarter(period_end) AS VARCHAR) AS quarter
    FROM income_items
)
SELECT ticker, period_end, quarter, count(*) OVER (PARTITION BY ticker, quarter) > 1 AS shared_label FROM p
