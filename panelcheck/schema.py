"""Column names and explicit schemas of the panel and the landed feeds."""

from pyspark.sql import types as T

# The four fields a panel row must carry, in the order reasons list them.
REQUIRED_FIELDS = ["revenue_mm", "net_income_mm", "total_equity_mm", "total_assets_mm"]

# The seven measures of a company-quarter row.
MEASURES = [
    "revenue_mm",
    "net_income_mm",
    "total_equity_mm",
    "total_assets_mm",
    "shares_out_mm",
    "eps_reported",
    "quarter_end_price",
]

# Panel columns as the rules see them: key, then measures.
PANEL_COLUMNS = ["ticker", "quarter", *MEASURES]

REPORT_COLUMNS = ["ticker", "quarter", "exception_type", "reason"]

# Exception labels in rule order.
EXCEPTION_TYPES = [
    "MISSING_FIELD",
    "DUPLICATE_ROW",
    "YOY_GROWTH_OUTLIER",
    "NEGATIVE_EQUITY_OR_REVENUE",
    "STALE_PRICE_FEED",
    "EPS_RECONCILIATION_MISMATCH",
]

# Statement line items the panel is built from.
INCOME_ITEMS = ["Total Revenue", "Net Income", "Diluted EPS", "Basic EPS"]
BALANCE_ITEMS = ["Stockholders Equity", "Total Assets"]
USED_ITEMS = INCOME_ITEMS + BALANCE_ITEMS


def _fields(spec):
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()

PANEL_SCHEMA = _fields([("line_no", _L), ("ticker", _S), ("quarter", _S)] + [(m, _D) for m in MEASURES])

INGESTED_PANEL_SCHEMA = _fields(
    [("ticker", _S), ("period_end", T.DateType()), ("quarter", _S)] + [(m, _D) for m in MEASURES]
)

STATEMENT_SCHEMA = _fields(
    [("ticker", _S), ("period_end", T.DateType()), ("item", _S), ("value", _S), ("received_at", _TS)]
)

PRICE_BARS_SCHEMA = _fields(
    [
        ("ticker", _S),
        ("bar_ts", _TS),
        ("exchange_tz", _S),
        ("bar_interval", _S),
        ("close", _D),
        ("volume", _L),
    ]
)

COMPANY_INFO_SCHEMA = _fields(
    [
        ("ticker", _S),
        ("long_name", _S),
        ("exchange", _S),
        ("currency", _S),
        ("shares_outstanding", _D),
        ("fetched_at", _TS),
    ]
)

BASKET_SCHEMA = _fields([("ticker", _S), ("market", _S), ("added_on", T.DateType())])

FAULT_EDITS_SCHEMA = _fields(
    [
        ("edit_id", _L),
        ("ticker", _S),
        ("quarter_from", _S),
        ("quarter_to", _S),
        ("field", _S),
        ("action", _S),
        ("amount", _D),
    ]
)

FLAG_REVIEWS_SCHEMA = _fields(
    [
        ("review_id", _L),
        ("ticker", _S),
        ("quarter", _S),
        ("exception_type", _S),
        ("verdict", _S),
        ("note", _S),
        ("reviewed_at", _TS),
    ]
)

FLAG_VERDICTS_SCHEMA = _fields(
    [("verdict_id", _L), ("ticker", _S), ("quarter", _S), ("exception_type", _S), ("verdict", _S), ("reviewed_at", _TS)]
)

FX_RATES_SCHEMA = _fields(
    [("currency", _S), ("rate_date", T.DateType()), ("usd_per_unit", _D), ("published_at", _TS)]
)

REPORT_SCHEMA = _fields([(c, _S) for c in REPORT_COLUMNS])

TABLE_SCHEMAS = {
    "quarter_panel": PANEL_SCHEMA,
    "income_items": STATEMENT_SCHEMA,
    "balance_items": STATEMENT_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "company_info": COMPANY_INFO_SCHEMA,
    "basket": BASKET_SCHEMA,
    "fault_edits": FAULT_EDITS_SCHEMA,
    "flag_reviews": FLAG_REVIEWS_SCHEMA,
    "flag_verdicts": FLAG_VERDICTS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}
