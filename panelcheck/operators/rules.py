"""The six exception rules and the combined exception report.

Each rule maps a panel to its flagged rows: all input columns, any
rule-specific measures, then ``exception_type`` and ``reason``.  Rules never
repair or drop input: a flag is a prompt to investigate.

Every built-in rule is defined once, as helper columns, a predicate and a
reason expression.  The single-rule functions filter on their own predicate;
``exception_report`` evaluates the predicates in three branches and explodes
the matches: the row-local rules map-side with no shuffle, the series rules
over one hash exchange on ticker that carries only the columns they read,
and duplicates among rows without a ticker through an aggregation and a semi
join, so no window ever holds the NULL-ticker group.  There is no Python
evaluation.  User rules join through ``extra_rules`` and a bag union.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcheck.functions.numeric import clean, fixed, ieee_div, is_missing, percent
from panelcheck.operators.series import (
    DEFAULT_ORDER,
    growth_stat_columns,
    scored,
    series_order,
    with_growth,
    with_price_runs,
)
from panelcheck.schema import EXCEPTION_TYPES, REPORT_COLUMNS, REQUIRED_FIELDS

Rule = Callable[[DataFrame], DataFrame]

DUPLICATE_REASON = "Duplicate (ticker, quarter) record found in source data"


# --- row-local rules ---------------------------------------------------------


def missing_field_predicate() -> Column:
    pred = F.lit(False)
    for f in REQUIRED_FIELDS:
        pred = pred | is_missing(f)
    return pred


def missing_field_reason() -> Column:
    names = [F.when(is_missing(f), F.lit(f"'{f}'")) for f in REQUIRED_FIELDS]
    return F.concat(F.lit("Missing value(s) in: ["), F.concat_ws(", ", *names), F.lit("]"))


def negative_predicate() -> Column:
    return F.coalesce(clean("total_equity_mm") < 0, F.lit(False)) | F.coalesce(clean("revenue_mm") < 0, F.lit(False))


def negative_reason() -> Column:
    return F.when(
        F.coalesce(clean("total_equity_mm") < 0, F.lit(False)),
        F.concat(F.lit("Negative total equity ("), fixed("total_equity_mm", 1), F.lit("mm)")),
    ).otherwise(F.concat(F.lit("Negative revenue ("), fixed("revenue_mm", 1), F.lit("mm)")))


def eps_columns() -> dict[str, Column]:
    computed = ieee_div(F.col("net_income_mm"), F.col("shares_out_mm"))
    return {"eps_computed": computed}


def eps_diff_column() -> Column:
    return ieee_div(F.abs(clean("eps_reported") - F.col("eps_computed")), F.abs(F.col("eps_computed")))


def eps_predicate(tolerance: float) -> Column:
    return F.coalesce(F.col("eps_diff_pct") > F.lit(float(tolerance)), F.lit(False))


def eps_reason() -> Column:
    return F.concat(
        F.lit("Reported EPS "),
        fixed("eps_reported", 2),
        F.lit(" vs. computed "),
        fixed("eps_computed", 2),
        F.lit(" (net income / shares out) — "),
        percent("eps_diff_pct", 1),
        F.lit(" mismatch"),
    )


def yoy_reason(k: float) -> Column:
    return F.concat(
        F.lit("Revenue YoY growth of "),
        percent("revenue_yoy", 1),
        F.lit(f" is a >{k:.0f}-std-dev outlier vs. this company's own history"),
    )


def yoy_predicate(k: float) -> Column:
    dev = F.abs(F.col("revenue_yoy") - F.col("_mu"))
    return scored() & F.coalesce(dev > F.lit(float(k)) * F.col("_sd"), F.lit(False))


def stale_reason(min_consecutive: int) -> str:
    return (
        f"Quarter-end price unchanged for >= {min_consecutive} consecutive quarters — "
        "likely broken/stale data feed"
    )


def _flag(df: DataFrame, pred: Column, label: str, reason: Column) -> DataFrame:
    return df.filter(pred).withColumns({"exception_type": F.lit(label), "reason": reason})


def rule_missing_field(df: DataFrame) -> DataFrame:
    """Rows missing (NULL or NaN) any of the four required fields, naming every missing one."""
    return _flag(df, missing_field_predicate(), "MISSING_FIELD", missing_field_reason())


def rule_duplicate_row(df: DataFrame) -> DataFrame:
    """Every copy of a (ticker, quarter) key that occurs on more than one row; NULL keys match NULL."""
    out = _with_duplicate_key(df, _duplicate_keys(df))
    return out.withColumns({"exception_type": F.lit("DUPLICATE_ROW"), "reason": F.lit(DUPLICATE_REASON)})


def rule_yoy_outlier(
    df: DataFrame, std_threshold: float = 3.0, order_by: Sequence[str] = DEFAULT_ORDER, fill_missing: bool = True
) -> DataFrame:
    """Quarters whose four-row revenue growth is more than ``std_threshold`` sample deviations from the company mean.

    Missing revenue is carried forward before growth is taken;
    ``fill_missing=False`` leaves it missing instead.
    """
    cols = df.columns
    g = series_columns(df, order_by=order_by, fill_missing=fill_missing)
    out = g.filter(yoy_predicate(std_threshold))
    return out.select(
        *cols,
        "revenue_yoy",
        F.lit("YOY_GROWTH_OUTLIER").alias("exception_type"),
        yoy_reason(std_threshold).alias("reason"),
    )


def rule_negative_equity_or_revenue(df: DataFrame) -> DataFrame:
    """Rows with negative equity or negative revenue; one flag, naming equity when both are negative."""
    return _flag(df, negative_predicate(), "NEGATIVE_EQUITY_OR_REVENUE", negative_reason())


def _stale_flags(df: DataFrame, min_consecutive: int, order_by: Sequence[str]) -> DataFrame:
    runs = with_price_runs(df, order_by, run_col="_run", length_col="_run_length")
    stale = F.coalesce(F.col("_run_length") >= F.lit(max(int(min_consecutive), 2)), F.lit(False))
    first_of_key = Window.partitionBy("ticker", "quarter").orderBy(*series_order(order_by))
    first_of_key = first_of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("_stale", stale & F.col("ticker").isNotNull())
    return runs.withColumn("_stale_first", F.col("_stale") & (F.count_if(F.col("_stale")).over(first_of_key) == 1))


def rule_stale_price(df: DataFrame, min_consecutive: int = 3, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Every row of a run of at least ``min_consecutive`` equal prices, one flag per (ticker, quarter)."""
    cols = df.columns
    out = series_columns(df, min_consecutive, order_by).filter(F.col("_stale_first"))
    return out.select(
        *cols,
        F.lit("STALE_PRICE_FEED").alias("exception_type"),
        F.lit(stale_reason(min_consecutive)).alias("reason"),
    )


def rule_eps_reconciliation(df: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Rows whose reported EPS differs from net income / shares by more than ``tolerance``, relatively."""
    out = df.withColumns(eps_columns()).withColumn("eps_diff_pct", eps_diff_column())
    return _flag(out, eps_predicate(tolerance), "EPS_RECONCILIATION_MISMATCH", eps_reason())


DEFAULT_RULES: list[Rule] = [
    rule_missing_field,
    rule_duplicate_row,
    rule_yoy_outlier,
    rule_negative_equity_or_revenue,
    rule_stale_price,
    rule_eps_reconciliation,
]


def run_rules(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Bag union of each rule's flags, cut to the four report columns.

    Each rule sees the same unmodified input.  This is the path for user
    rules and the plain definition the combined report must equal.
    """
    out = None
    for rule in rules:
        part = df.transform(rule).select(*REPORT_COLUMNS)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return df.sparkSession.createDataFrame([], "ticker string, quarter string, exception_type string, reason string")
    return out


def _flag_entry(pred, label, reason, yoy=None, comp=None, diff=None) -> Column:
    null_d = F.lit(None).cast("double")
    return F.when(
        pred,
        F.struct(
            F.lit(label).alias("exception_type"),
            reason.alias("reason"),
            (null_d if yoy is None else yoy).alias("revenue_yoy"),
            (null_d if comp is None else comp).alias("eps_computed"),
            (null_d if diff is None else diff).alias("eps_diff_pct"),
        ),
    )


def _explode_flags(x: DataFrame, carry: Sequence[str], entries: list[Column]) -> DataFrame:
    x = x.select(*carry, F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("_flags"))
    return x.filter(F.size("_flags") > 0).select(*carry, F.inline("_flags"))


def row_local_flags(df: DataFrame, tolerance: float = 0.02, carry: Sequence[str] | None = None) -> DataFrame:
    """Flags of the three rules that look at one row only: missing fields, negative values, EPS mismatch.

    They need no shuffle and run map-side, on every row whatever its key.
    """
    carry = list(carry or df.columns)
    x = df.withColumns(eps_columns()).withColumn("eps_diff_pct", eps_diff_column())
    return _explode_flags(
        x,
        carry,
        [
            _flag_entry(missing_field_predicate(), "MISSING_FIELD", missing_field_reason()),
            _flag_entry(negative_predicate(), "NEGATIVE_EQUITY_OR_REVENUE", negative_reason()),
            _flag_entry(
                eps_predicate(tolerance),
                "EPS_RECONCILIATION_MISMATCH",
                eps_reason(),
                comp=F.col("eps_computed"),
                diff=F.col("eps_diff_pct"),
            ),
        ],
    )


def series_columns(
    df: DataFrame, min_consecutive: int = 3, order_by: Sequence[str] = DEFAULT_ORDER, fill_missing: bool = True
) -> DataFrame:
    """The rows with a ticker plus the series helper columns (growth, fill, runs, statistics, markers).

    A company's series sits in one window partition.  That holds at any scale:
    a quarterly series has at most some tens of rows, and more data means more
    companies.
    """
    x = with_growth(df.filter(F.col("ticker").isNotNull()), order_by, fill_missing=fill_missing, filled_col="_filled")
    x = _stale_flags(x.withColumns(growth_stat_columns()), min_consecutive, order_by)
    return x.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("ticker", "quarter")))


def series_flags(
    df: DataFrame,
    std_threshold: float = 3.0,
    min_consecutive: int = 3,
    order_by: Sequence[str] = DEFAULT_ORDER,
    carry: Sequence[str] | None = None,
    fill_missing: bool = True,
) -> DataFrame:
    """Flags of the rules that read a company's series: duplicates, growth outliers, stale prices.

    Only rows with a ticker take part, and only the columns these rules read
    (plus ``carry``) go through the one hash exchange on ticker.
    """
    carry = list(carry or df.columns)
    need = list(dict.fromkeys([*carry, "ticker", "quarter", *order_by, "revenue_mm", "quarter_end_price"]))
    x = series_columns(df.select(*need), min_consecutive, order_by, fill_missing)
    return _explode_flags(
        x,
        carry,
        [
            _flag_entry(F.col("_copies") > 1, "DUPLICATE_ROW", F.lit(DUPLICATE_REASON)),
            _flag_entry(
                yoy_predicate(std_threshold), "YOY_GROWTH_OUTLIER", yoy_reason(std_threshold), yoy=F.col("revenue_yoy")
            ),
            _flag_entry(F.col("_stale_first"), "STALE_PRICE_FEED", F.lit(stale_reason(min_consecutive))),
        ],
    )


def _duplicate_keys(df: DataFrame) -> DataFrame:
    """(ticker, quarter) keys on more than one row; an aggregation, so copies are counted map-side first."""
    return df.groupBy("ticker", "quarter").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).drop("_n")


def _with_duplicate_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (ticker, quarter) is in ``keys``, NULL matching NULL."""
    k = keys.select(F.col("ticker").alias("_k_ticker"), F.col("quarter").alias("_k_quarter"))
    cond = df["ticker"].eqNullSafe(k["_k_ticker"]) & df["quarter"].eqNullSafe(k["_k_quarter"])
    return df.join(k, cond, "left_semi")


def null_ticker_duplicate_flags(df: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Duplicate flags among rows without a ticker, which form one key group per quarter.

    Rows without a ticker can be many; counting their keys by aggregation and
    semi-joining back keeps them out of any single window partition.
    """
    carry = list(carry or df.columns)
    nk = df.filter(F.col("ticker").isNull())
    dup = _with_duplicate_key(nk, _duplicate_keys(nk))
    return _explode_flags(dup, carry, [_flag_entry(F.lit(True), "DUPLICATE_ROW", F.lit(DUPLICATE_REASON))])


def flag_rows(
    df: DataFrame,
    std_threshold: float = 3.0,
    min_consecutive: int = 3,
    tolerance: float = 0.02,
    order_by: Sequence[str] = DEFAULT_ORDER,
    carry: Sequence[str] | None = None,
    fill_missing: bool = True,
) -> DataFrame:
    """All six rules: one output row per (input row, matching rule).

    Output: the ``carry`` columns (all input columns by default),
    ``exception_type``, ``reason``, and ``revenue_yoy``, ``eps_computed`` and
    ``eps_diff_pct`` (set on the flags of the rule that defines them, else
    NULL).  Row-local rules run map-side; series rules share one narrow hash
    exchange on ticker; rows without a ticker never enter a window.  Stale
    prices keep only the first flagged row per (ticker, quarter) through a
    running count, since no row may be dropped while other rules need it.
    """
    carry = list(carry or df.columns)
    return (
        row_local_flags(df, tolerance, carry)
        .unionByName(series_flags(df, std_threshold, min_consecutive, order_by, carry, fill_missing))
        .unionByName(null_ticker_duplicate_flags(df, carry))
    )


def exception_report(
    df: DataFrame,
    std_threshold: float = 3.0,
    min_consecutive: int = 3,
    tolerance: float = 0.02,
    order_by: Sequence[str] = DEFAULT_ORDER,
    extra_rules: Sequence[Rule] = (),
    fill_missing: bool = True,
) -> DataFrame:
    """The combined report: one row per flag as (ticker, quarter, exception_type, reason).

    A row flagged by several rules appears once per rule; repeated rows
    appear once per copy.  ``extra_rules`` are user rules whose outputs carry
    the four report columns; their flags join by bag union.
    """
    out = flag_rows(df, std_threshold, min_consecutive, tolerance, order_by, ["ticker", "quarter"], fill_missing)
    out = out.select(*REPORT_COLUMNS)
    for rule in extra_rules:
        out = out.unionByName(df.transform(rule).select(*REPORT_COLUMNS))
    return out


def rule_rank(col: str = "exception_type") -> Column:
    """Position of a built-in label in rule order (1 to 6); user labels sort after."""
    expr = F.lit(len(EXCEPTION_TYPES) + 1)
    for i, label in reversed(list(enumerate(EXCEPTION_TYPES, start=1))):
        expr = F.when(F.col(col) == label, F.lit(i)).otherwise(expr)
    return expr


def flag_details(df: DataFrame, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The report keyed to panel lines, with each rule's own measures for tracing flags."""
    return flag_rows(df, order_by=order_by, carry=["line_no", "ticker", "quarter"]).select(
        "line_no", "ticker", "quarter", "exception_type", "reason", "revenue_yoy", "eps_computed", "eps_diff_pct"
    )


def rule_assets_below_equity(df: DataFrame) -> DataFrame:
    """An example user rule: total assets below total equity, which implies negative liabilities."""
    pred = F.coalesce(clean("total_assets_mm") < clean("total_equity_mm"), F.lit(False))
    reason = F.concat(
        F.lit("Total assets ("),
        fixed("total_assets_mm", 1),
        F.lit("mm) below total equity ("),
        fixed("total_equity_mm", 1),
        F.lit("mm)"),
    )
    return _flag(df, pred, "ASSETS_BELOW_EQUITY", reason)
