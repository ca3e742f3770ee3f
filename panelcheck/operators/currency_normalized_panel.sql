-- Panel amounts in US dollars at the last usable rate on or before each quarter's end.
WITH currencies AS (
  SELECT ticker, arg_min(currency, (-epoch_us(fetched_at), currency)) AS currency
  FROM company_info WHERE currency IS NOT NULL GROUP BY ticker
),
rates AS (
  SELECT currency, rate_date, arg_max(usd_per_unit, (published_at, usd_per_unit)) AS rate
  FROM fx_rates WHERE usd_per_unit > 0 AND isfinite(usd_per_unit) GROUP BY currency, rate_date
),
lines AS (
  SELECT p.*, c.currency,
    CASE WHEN regexp_full_match(quarter, '[0-9]{4}Q[1-4]')
      THEN last_day(make_date(CAST(quarter[1:4] AS INT), CAST(quarter[6:6] AS INT) * 3, 1)) END AS ends
  FROM quarter_panel p LEFT JOIN currencies c USING (ticker)
),
rated AS (
  SELECT l.*, CASE WHEN currency = 'USD' THEN 1.0::DOUBLE ELSE (
    SELECT arg_max(rate, rate_date) FROM rates r WHERE r.currency = l.currency AND r.rate_date <= l.ends) END AS usd_rate
  FROM lines l
)
SELECT line_no, ticker, quarter, currency, usd_rate,
  CASE WHEN NOT isnan(revenue_mm) THEN revenue_mm END * usd_rate AS revenue_mm,
  CASE WHEN NOT isnan(net_income_mm) THEN net_income_mm END * usd_rate AS net_income_mm,
  CASE WHEN NOT isnan(total_equity_mm) THEN total_equity_mm END * usd_rate AS total_equity_mm,
  CASE WHEN NOT isnan(total_assets_mm) THEN total_assets_mm END * usd_rate AS total_assets_mm,
  CASE WHEN NOT isnan(shares_out_mm) THEN shares_out_mm END AS shares_out_mm,
  CASE WHEN NOT isnan(eps_reported) THEN eps_reported END * usd_rate AS eps_reported,
  CASE WHEN NOT isnan(quarter_end_price) THEN quarter_end_price END * usd_rate AS quarter_end_price
FROM rated
