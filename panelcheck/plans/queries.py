"""Named jobs over a folder of landed tables, each a function of (spark, tables_dir).

These are the entry points a scheduler or a notebook calls.  Each reads the
tables it needs with their declared schemas and returns a lazy DataFrame;
jobs that store tables or exports write them under a fresh run folder in the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcheck.operators import company, currency, faults, feed_checks, history, prices, quality, reports, rules, series, statements, triage
from panelcheck.plans import ingest, job
from panelcheck.schema import PANEL_SCHEMA
from panelcheck.session import run_dir, shared_dir
from panelcheck.sources.storage import read_csv, store_table, write_csv
from panelcheck.sources.tables import read_stream, read_table
from panelcheck.streaming import jobs as streams

# Default as-of instant of feed jobs: 2026-01-01T00:00Z, in epoch microseconds.
DEFAULT_AS_OF_MICROS = 1_767_225_600_000_000
# In epoch seconds: the two runs that are compared (2025-12-01 and 2026-03-01) and the start of the review queue (2026-02-15).
PREVIOUS_RUN, CURRENT_RUN, REVIEW_START = 1_764_547_200, 1_772_323_200, 1_771_113_600


def default_as_of() -> Column:
    return F.timestamp_micros(F.lit(DEFAULT_AS_OF_MICROS))


def panel(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "quarter_panel")


def report(spark: SparkSession, d: str) -> DataFrame:
    return rules.exception_report(panel(spark, d))


def feeds(spark: SparkSession, d: str) -> ingest.Feeds:
    return ingest.Feeds(
        income=read_table(spark, d, "income_items"),
        balance=read_table(spark, d, "balance_items"),
        bars=read_table(spark, d, "price_bars"),
        info=read_table(spark, d, "company_info"),
        basket=read_table(spark, d, "basket"),
    )


# --- rules and the report ----------------------------------------------------


def rule_missing_field(spark, d):
    """Rows missing (NULL or NaN) any of the four required fields, naming every missing one."""
    return rules.rule_missing_field(panel(spark, d))


def rule_duplicate_row(spark, d):
    """Every copy of a (ticker, quarter) key that occurs on more than one row; NULL keys match NULL."""
    return rules.rule_duplicate_row(panel(spark, d))


def rule_yoy_outlier(spark, d):
    """Quarters whose four-row revenue growth is more than ``std_threshold`` sample deviations from the company mean."""
    return rules.rule_yoy_outlier(panel(spark, d))


def rule_negative_equity_or_revenue(spark, d):
    """Rows with negative equity or negative revenue; one flag, naming equity when both are negative."""
    return rules.rule_negative_equity_or_revenue(panel(spark, d))


def rule_stale_price(spark, d):
    """Every row of a run of at least ``min_consecutive`` equal prices, one flag per (ticker, quarter)."""
    return rules.rule_stale_price(panel(spark, d))


def rule_eps_reconciliation(spark, d):
    """Rows whose reported EPS differs from net income / shares by more than ``tolerance``, relatively."""
    return rules.rule_eps_reconciliation(panel(spark, d))


def exception_report(spark, d):
    """All six rules with default thresholds on the panel, as one report of flags with reasons."""
    return report(spark, d)


def custom_rule(spark, d):
    """The combined report with a user rule added: total assets below equity, which no balance sheet allows."""
    return rules.exception_report(panel(spark, d), extra_rules=[rules.rule_assets_below_equity])


def flag_details(spark, d):
    """The report keyed to panel lines, with each rule's own measures for tracing flags."""
    return rules.flag_details(panel(spark, d))


def yoy_growth(spark, d):
    """Each row's revenue growth over four rows of its company's series (non-NULL tickers only)."""
    return series.yoy_growth(panel(spark, d))


def yoy_stats(spark, d):
    """Per company: count, mean and sample deviation of its growth values, and whether the rule can score it."""
    return series.yoy_stats(panel(spark, d))


def price_runs(spark, d):
    """Runs of equal consecutive quarter-end prices per company, with each row's run length."""
    return series.price_runs(panel(spark, d))


# --- summaries ---------------------------------------------------------------


def load_profile(spark, d):
    """Row count and exact distinct non-NULL tickers of a panel."""
    return reports.load_profile(panel(spark, d))


def counts_by_type(spark, d):
    """Flags per exception type, largest first; types without flags are absent."""
    return reports.counts_by_type(report(spark, d))


def flagged_company_share(spark, d):
    """Percent of distinct panel companies with at least one flag (NULL on an empty panel)."""
    return reports.flagged_company_share(panel(spark, d), report(spark, d))


def exception_matrix(spark, d):
    """Company-by-type flag counts, zero-filled, one row per non-NULL panel ticker."""
    return reports.exception_matrix(panel(spark, d), report(spark, d))


def flagged_history(spark, d):
    """Every panel row of a company with at least one flag, all columns, repeats kept."""
    return reports.flagged_history(panel(spark, d), report(spark, d))


def trend_series(spark, d):
    """Revenue and net income per panel row of flagged companies, with that quarter's flag types."""
    return reports.trend_series(panel(spark, d), report(spark, d))


def exceptions_by_quarter(spark, d):
    """Flags and distinct flagged companies per (quarter, exception type)."""
    return reports.exceptions_by_quarter(report(spark, d))


def exceptions_by_market(spark, d):
    """Flags per listing market and type; a ticker's market is its smallest basket market, else 'unknown'."""
    return reports.exceptions_by_market(report(spark, d), read_table(spark, d, "basket"))


def top_flagged_companies(spark, d):
    """The ``k`` companies with most flags (ties by ticker), with their distinct flag types."""
    return reports.top_flagged_companies(report(spark, d))


def rule_precision_vs_reviews(spark, d):
    """Per rule: reviews, reviews matching a flag, data errors among them, unmatched reviews, precision."""
    return reports.rule_precision_vs_reviews(report(spark, d), read_table(spark, d, "flag_reviews"))


def flag_triage_model(spark, d):
    """Every flag of the panel's report with its verdict (when reviewed) and its modelled chance of being a data error."""
    return triage.flag_triage_model(panel(spark, d), read_table(spark, d, "flag_reviews"))


# --- storage and exports -----------------------------------------------------


def export_report_csv(spark, d):
    """Writes the report as CSV in rule order, then ticker, quarter (NULLs last) and reason, with its export order."""
    folder = run_dir(spark, "export_report_csv")
    return job.export_report(report(spark, d), f"{folder}/report_csv")


def export_panel_csv(spark, d):
    """Writes the panel as CSV with a header and reads it back."""
    folder = run_dir(spark, "export_panel_csv")
    write_csv(panel(spark, d), f"{folder}/panel_csv")
    return read_csv(spark, f"{folder}/panel_csv", PANEL_SCHEMA)


def store_and_reload_panel(spark, d):
    """Stores the delivered panel as a named table, replacing its earlier content, and reads it back."""
    return store_table(panel(spark, d), "delivered_panel", f"{run_dir(spark, 'store_and_reload_panel')}/panel")


# --- fault planting ----------------------------------------------------------


def edits(spark, d):
    return read_table(spark, d, "fault_edits")


def inject_override(spark, d):
    """Sets matched cells to ``amount`` ('set') or NULL ('set_null'); the highest edit_id decides per cell."""
    return faults.inject_override(panel(spark, d), edits(spark, d))


def inject_spike(spark, d):
    """Multiplies matched cells by the product of every matching 'scale' amount; NULL and NaN stay."""
    return faults.inject_spike(panel(spark, d), edits(spark, d))


def inject_duplicate(spark, d):
    """Appends one exact copy of each row per matching 'duplicate' edit, tagged with that edit's id."""
    return faults.inject_duplicate(panel(spark, d), edits(spark, d))


def inject_freeze(spark, d):
    """Holds each 'freeze' edit's field at its anchor's value: the first matched row by quarter, then line_no."""
    return faults.inject_freeze(panel(spark, d), edits(spark, d))


def apply_fault_edits(spark, d):
    """Applies every edit in ascending edit_id, each to the result of the earlier ones."""
    return faults.apply_fault_edits(panel(spark, d), edits(spark, d))


def _before_after(spark, d):
    p = panel(spark, d)
    shared_dir(spark)
    # the rules read the edited panel in several branches: materialize the ordered replay once
    edited = faults.apply_fault_edits(p, edits(spark, d)).checkpoint()
    before = rules.exception_report(p)
    after = rules.exception_report(edited, order_by=("line_no", "copy_edit_id"))
    return before, after


def report_diff_after_edits(spark, d):
    """Flags that appeared ('added') or disappeared ('removed') between two reports, with the change in count."""
    before, after = _before_after(spark, d)
    return reports.report_diff(before, after)


def planted_fault_recall(spark, d):
    """Per fault edit: whether a new flag fell on its ticker inside its quarter range, and the new flag types."""
    before, after = _before_after(spark, d)
    return reports.planted_fault_recall(edits(spark, d), reports.new_flags(before, after))


def rule_threshold_sweep(spark, d):
    """Flag counts of the three tunable rules over a grid of thresholds."""
    return quality.rule_threshold_sweep(panel(spark, d))


# --- panel quality -----------------------------------------------------------


def panel_key_validation(spark, d):
    """Panel lines whose ticker or quarter is missing or malformed, with the first problem found."""
    return quality.panel_key_validation(panel(spark, d))


def ticker_variants(spark, d):
    """Canonical tickers (trimmed, upper-cased) reached by two or more distinct spellings."""
    return quality.ticker_variants(panel(spark, d))


def quarter_gaps(spark, d):
    """Calendar quarters missing between each company's first and last well-formed quarter."""
    return quality.quarter_gaps(panel(spark, d))


def approx_distinct_tickers(spark, d):
    """HyperLogLog++ estimate of distinct non-NULL tickers per table."""
    names = ["price_bars", "income_items", "balance_items", "company_info", "basket", "quarter_panel"]
    return quality.approx_distinct_tickers({n: read_table(spark, d, n) for n in names})


def yoy_growth_quantiles(spark, d):
    """Approximate percentiles (rank error 1/accuracy) of all finite growth values, pooled."""
    return quality.yoy_growth_quantiles(panel(spark, d))


def yoy_outlier_base_check(spark, d):
    """Each growth outlier with its base row four positions back, and whether the base growth was itself unusually low."""
    return quality.yoy_outlier_base_check(panel(spark, d))


def yoy_outlier_iterated(spark, d):
    """Repeats the growth outlier test on the values not yet flagged until a round flags nothing."""
    return quality.yoy_outlier_iterated(panel(spark, d))


# --- statements and company facts ---------------------------------------------


def income_statement_pivot(spark, d):
    """Revenue, net income and both EPS figures per (ticker, period_end), plus whether the company ever reports diluted EPS."""
    return statements.income_statement_pivot(read_table(spark, d, "income_items"))


def balance_sheet_pivot(spark, d):
    """Equity and total assets per (ticker, period_end)."""
    return statements.balance_sheet_pivot(read_table(spark, d, "balance_items"))


def eps_fallback(spark, d):
    """Each period's reported EPS: diluted, or basic when the company never reports diluted or reports 0."""
    return statements.eps_fallback(read_table(spark, d, "income_items"))


def join_balance_sheet(spark, d):
    """Income periods with equity and assets from the balance sheet of exactly the same period end."""
    return statements.join_balance_sheet(read_table(spark, d, "income_items"), read_table(spark, d, "balance_items"))


def quarter_label(spark, d):
    """Calendar quarter of each statement period end, marking companies with two period ends in one quarter."""
    return statements.quarter_label(read_table(spark, d, "income_items"))


def quarantine_bad_feed_values(spark, d):
    """Every statement row whose value text is neither NULL, 'NaN' nor a number, once per occurrence."""
    folder = run_dir(spark, "quarantine_bad_feed_values")
    q = statements.quarantine_bad_feed_values(read_table(spark, d, "income_items"), read_table(spark, d, "balance_items"))
    q.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.schema(q.schema).parquet(f"{folder}/quarantine")


def statement_restatements(spark, d):
    """Statement lines delivered with at least two distinct parsed values, with the first and latest value."""
    return statements.statement_restatements(read_table(spark, d, "income_items"), read_table(spark, d, "balance_items"))


def filing_lag_profile(spark, d):
    """Per company: days from each period end (00:00 UTC) to its first statement delivery."""
    return statements.filing_lag_profile(read_table(spark, d, "income_items"))


def balance_period_mismatch(spark, d):
    """Income periods without a balance sheet on the same date, with the nearest balance period end."""
    return statements.balance_period_mismatch(read_table(spark, d, "income_items"), read_table(spark, d, "balance_items"))


def join_shares(spark, d):
    """Each income period with its company's current share count in millions."""
    return company.join_shares(read_table(spark, d, "income_items"), read_table(spark, d, "company_info"))


def share_count_jumps(spark, d):
    """Consecutive snapshots whose share count moved by a split-like ratio (>= 1.5 or <= 2/3)."""
    return company.share_count_jumps(read_table(spark, d, "company_info"))


# --- prices ------------------------------------------------------------------


def local_wall_time(spark, d):
    """Every bar with its exchange-local wall time and local date."""
    return prices.local_wall_time(read_table(spark, d, "price_bars"))


def dedupe_price_bars(spark, d):
    """One bar per (ticker, bar_ts, bar_interval); the close only when all delivered closes agree."""
    return prices.dedupe_price_bars(read_table(spark, d, "price_bars"))


def bar_quality_profile(spark, d):
    """Per company: rows, missing closes and zones, zero volumes, re-delivered rows, conflicting bar keys, first and last bar."""
    return prices.bar_quality_profile(read_table(spark, d, "price_bars"))


def stale_bar_runs(spark, d):
    """Stretches of at least ``min_bars`` consecutive daily bars with exactly the same close."""
    return prices.stale_bar_runs(read_table(spark, d, "price_bars"))


def asof_price(spark, d):
    """For each income period, the close of the last complete bar at or before 00:00 local time of period_end."""
    return prices.asof_price(read_table(spark, d, "income_items"), read_table(spark, d, "price_bars"))


def price_cross_check(spark, d):
    """Each panel quarter-end price against the last complete bar close on or before the quarter's last day."""
    return prices.price_cross_check(panel(spark, d), read_table(spark, d, "price_bars"))


def stale_flag_cross_check(spark, d):
    """Stale-price flags against the company's daily bars inside the flagged calendar quarter."""
    return prices.stale_flag_cross_check(rules.rule_stale_price(panel(spark, d)), read_table(spark, d, "price_bars"))


def feed_freshness(spark, d):
    """Per basket company: latest statement, balance, complete bar and company-fact stamps up to ``as_of``."""
    f = feeds(spark, d)
    return prices.feed_freshness(f.basket, f.income, f.balance, f.bars, f.info, default_as_of())


# --- ingestion and the full run ----------------------------------------------


def basket_filter(spark, d):
    """Rows of ``feed`` whose ticker is exactly a basket ticker; a semi join, so repeated basket rows never multiply."""
    return ingest.basket_filter(read_table(spark, d, "income_items"), read_table(spark, d, "basket"))


def ingest_feeds_to_panel(spark, d):
    """Ingests the feeds, writes quarantine and status tables, stores the panel table and reloads it."""
    folder = run_dir(spark, "ingest_feeds_to_panel")
    return job.store_ingested_panel(spark, feeds(spark, d), default_as_of(), folder)


def ingest_status(spark, d):
    """Per ticker seen in the basket or any feed: basket membership, load status, panel rows and bad records."""
    return ingest.ingest_status(feeds(spark, d))


def export_ingested_panel_csv(spark, d):
    """Ingests the feeds, writes the status table and the panel as the CSV delivery file, and reads it back."""
    folder = run_dir(spark, "export_ingested_panel_csv")
    return job.export_ingested_panel_csv(spark, feeds(spark, d), default_as_of(), folder)


def exception_run_end_to_end(spark, d):
    """Ingest, store and reload the panel, run all rules, export the report and write every summary."""
    folder = run_dir(spark, "exception_run_end_to_end")
    return job.exception_run_end_to_end(spark, feeds(spark, d), default_as_of(), folder).report


def exception_run_changes(spark, d):
    """Two runs, on the feeds of December 2025 and of March 2026, and what became of each flag in between."""
    moments = [F.timestamp_micros(F.lit(s * 1_000_000)) for s in (PREVIOUS_RUN, CURRENT_RUN)]
    return job.exception_run_changes(spark, feeds(spark, d), *moments, run_dir(spark, "exception_run_changes"))


# --- the panel in dollars, against the feeds and over time ---------------------


def currency_normalized_panel(spark, d):
    """Every panel row with its amounts in US dollars at the rate of the quarter's end."""
    return currency.currency_normalized_panel(panel(spark, d), read_table(spark, d, "company_info"), read_table(spark, d, "fx_rates"))


def market_quarter_totals(spark, d):
    """Revenue, income, assets and market value in US dollars per listing market and quarter."""
    info, rates, basket = (read_table(spark, d, t) for t in ("company_info", "fx_rates", "basket"))
    return currency.market_quarter_totals(panel(spark, d), info, rates, basket)


def all_verdicts(spark, d):
    """Both tables of analyst verdicts as one."""
    late = read_table(spark, d, "flag_verdicts").withColumnRenamed("verdict_id", "review_id")
    return read_table(spark, d, "flag_reviews").drop("note").unionByName(late)


def flag_review_queue(spark, d):
    """The review queue of 15 February 2026, 50 flags a day, likeliest data errors first."""
    as_of = F.timestamp_micros(F.lit(REVIEW_START * 1_000_000))
    return triage.flag_review_queue(panel(spark, d), all_verdicts(spark, d), as_of)


def _feed_panel(spark, d):
    """The panel as rebuilt from the feeds, written once because several joins read it."""
    folder = run_dir(spark, "feed_panel")
    ingest.ingest_feeds_to_panel(feeds(spark, d), default_as_of()).panel.write.parquet(folder)
    return spark.read.parquet(folder)


def panel_feed_reconciliation(spark, d):
    """The delivered panel beside the one rebuilt from the feeds, with the measures that disagree."""
    return feed_checks.panel_feed_reconciliation(panel(spark, d), ingest.ingest_feeds_to_panel(feeds(spark, d), default_as_of()).panel)


def flag_explanations(spark, d):
    """A plausible first explanation for each growth, EPS and stale-price flag."""
    return feed_checks.flag_explanations(panel(spark, d), read_table(spark, d, "income_items"), read_table(spark, d, "price_bars"))


def corrected_panel(spark, d):
    """The panel with confirmed errors replaced by the feeds' values, stored, and the flags that stay open."""
    verdicts = all_verdicts(spark, d)
    corrected = feed_checks.corrected_lines(panel(spark, d), verdicts, _feed_panel(spark, d))
    stored = store_table(corrected, "corrected_panel", f"{run_dir(spark, 'corrected_panel')}/panel")
    return feed_checks.with_open_types(stored, verdicts)


def fundamentals_as_known(spark, d):
    """Four-quarter revenue and income of every company as known on each month end from 2019 to 2025."""
    return history.fundamentals_as_known(read_table(spark, d, "income_items"))


def growth_peer_percentile(spark, d):
    """Each revenue growth's percentile among its market's companies in the same quarter."""
    return history.growth_peer_percentile(panel(spark, d), read_table(spark, d, "basket"))


def revenue_level_shifts(spark, d):
    """Quarters from which a company's revenue stays on another level."""
    return history.revenue_level_shifts(panel(spark, d))


def statement_identities(spark, d):
    """Sums between statement items that hold for nearly every company and period."""
    return history.statement_identities(read_table(spark, d, "income_items"), read_table(spark, d, "balance_items"))


# --- streams and merges ------------------------------------------------------


def upsert_panel_delivery(spark, d):
    """Merges the delivered panel into an empty stored one, setting lines without a ticker or quarter aside."""
    folder = run_dir(spark, "upsert_panel_delivery")
    merged, rejects = streams.upsert_panel_delivery(spark.createDataFrame([], PANEL_SCHEMA), panel(spark, d))
    rejects.write.parquet(f"{folder}/rejects")
    return store_table(merged, "current_panel", f"{folder}/panel")


def stream_row_rules(spark, d):
    """Appends row-rule flags of arriving panel rows to a flag table; returns the table after the stream drains."""
    shared_dir(spark)
    folder = run_dir(spark, "stream_row_rules")
    return streams.stream_row_rules(spark, read_stream(spark, d, "quarter_panel"), folder)


def stream_latest_prices(spark, d):
    """Keeps one latest complete bar per ticker; the streaming aggregation's state makes arrival order irrelevant."""
    folder = run_dir(spark, "stream_latest_prices")
    return streams.stream_latest_prices(spark, read_stream(spark, d, "price_bars"), folder)


def stream_stale_bars(spark, d):
    """Maintains stale daily-bar runs as bars arrive in any order."""
    folder = run_dir(spark, "stream_stale_bars")
    return streams.stream_stale_bars(spark, read_stream(spark, d, "price_bars"), folder)


def incremental_exception_report(spark, d):
    """Keeps the full exception report current: each batch recomputes every ticker it touches over all rows received."""
    folder = run_dir(spark, "incremental_exception_report")
    return streams.incremental_exception_report(spark, read_stream(spark, d, "quarter_panel"), folder)


def stream_feed_ingest(spark, d):
    """Keeps the stored panel current as statement lines arrive."""
    folder = run_dir(spark, "stream_feed_ingest")
    return streams.stream_feed_ingest(
        spark,
        read_stream(spark, d, "income_items"),
        read_stream(spark, d, "balance_items"),
        feeds(spark, d),
        default_as_of(),
        folder,
    )
