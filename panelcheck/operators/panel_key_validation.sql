-- Panel lines whose ticker or quarter is missing or malformed, with the first problem found.
SELECT line_no, ticker, quarter, problem FROM (
    SELECT line_no, ticker, quarter,
        CASE
            WHEN ticker IS NULL THEN 'null_ticker'
            WHEN quarter IS NULL THEN 'null_quarter'
            WHEN regexp_matches(ticker, '^\s|\s$') OR ticker <> upper(ticker) THEN 'ticker_format'
            WHEN NOT regexp_matches(quarter, '^[0-9]{4}Q[1-4]$') THEN 'quarter_format'
        END AS problem
    FROM quarter_panel
)
WHERE problem IS NOT NULL
