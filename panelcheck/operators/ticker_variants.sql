-- Canonical tickers (trimmed, upper-cased) reached by two or more distinct spellings.
WITH t AS (
    SELECT ticker, count(*) AS n FROM quarter_panel WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS canonical,
       list_sort(list(ticker)) AS variants,
       sum(n)::BIGINT AS rows
FROM t
GROUP BY canonical
HAVING count(*) >= 2
