"""Every named job runs on tables with no rows and returns its columns."""

import inspect
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelcheck.plans import queries

TABLES = ["quarter_panel", "price_bars", "income_items", "balance_items", "company_info", "basket", "fault_edits", "flag_reviews", "flag_verdicts", "fx_rates"]
SKIP = {"all_verdicts", "panel", "report", "feeds", "edits", "default_as_of"}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in SKIP
)


@pytest.fixture(scope="module")
def empty_dir(data_dir):
    folder = Path(tempfile.mkdtemp(prefix="empty-tables-"))
    for name in TABLES:
        t = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(t.slice(0, 0), folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = getattr(queries, name)(spark, str(empty_dir))
    assert df.columns
    rows = df.collect()
    fixed = {
        "load_profile": 1,
        "flagged_company_share": 1,
        "approx_distinct_tickers": 6,
        "rule_threshold_sweep": 15,
        "rule_precision_vs_reviews": 6,
        "yoy_growth_quantiles": 7,
    }
    assert len(rows) == fixed.get(name, 0)


def test_empty_panel_profile_and_share(spark, empty_dir):
    assert queries.load_profile(spark, str(empty_dir)).first().asDict() == {"rows": 0, "tickers": 0}
    share = queries.flagged_company_share(spark, str(empty_dir)).first()
    assert share.all_tickers == 0 and share.flagged_pct is None
