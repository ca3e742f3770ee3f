"""Data-quality checks for company-by-quarter financial panels on Spark.

The package standardizes vendor statement and price feeds into one
company-quarter panel, runs six exception rules over it (missing fields,
duplicate keys, growth outliers, negative balances, stale prices and EPS
mismatches), and summarizes the resulting flags.  Every step is a lazy
``DataFrame -> DataFrame`` function made of built-in Spark expressions,
joins and window functions.
"""

from panelcheck.schema import MEASURES, PANEL_COLUMNS, REQUIRED_FIELDS
from panelcheck.operators.rules import (
    DEFAULT_RULES,
    exception_report,
    rule_duplicate_row,
    rule_eps_reconciliation,
    rule_missing_field,
    rule_negative_equity_or_revenue,
    rule_stale_price,
    rule_yoy_outlier,
    run_rules,
)

__all__ = [
    "DEFAULT_RULES",
    "MEASURES",
    "PANEL_COLUMNS",
    "REQUIRED_FIELDS",
    "exception_report",
    "rule_duplicate_row",
    "rule_eps_reconciliation",
    "rule_missing_field",
    "rule_negative_equity_or_revenue",
    "rule_stale_price",
    "rule_yoy_outlier",
    "run_rules",
]
