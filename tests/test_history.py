"""What was known when, growth against peers, level shifts, shared series and identities, against direct searches."""

import calendar
import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from panelcheck.operators import history
from panelcheck.schema import BASKET_SCHEMA, PANEL_SCHEMA, STATEMENT_SCHEMA


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def chosen(lines, item):
    """The value of the latest delivery; of equally late ones, the largest."""
    found = [(r[4], number(r[3]) is not None, number(r[3]) or 0.0) for r in lines if r[2] == item]
    return (max(found)[2] if max(found)[1] else None) if found else None


def statement_lines(rng, tickers=3, periods=9):
    rows = []
    for t in range(tickers):
        for p in range(periods):
            end = date(2019 + p // 4, (1, 4, 7, 10)[p % 4], 28)
            for item in ("Total Revenue", "Net Income"):
                for _ in range(rng.choice([0, 1, 1, 2])):
                    at = datetime(end.year, end.month, end.day, tzinfo=timezone.utc) + timedelta(hours=rng.choice([-900, 24 * 40, 24 * 400, 72, 71]))
                    rows += [(f"T{t}", end, item, rng.choice(["5e6", "7000000", "n/a", None, "1e6"]), at)] * rng.choice([1, 2])
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_known_fundamentals_equal_a_filter_per_date(spark, seed):
    rows = statement_lines(random.Random(seed))
    first, last = date(2019, 3, 31), date(2021, 12, 31)
    got = history.fundamentals_as_known(spark.createDataFrame(rows, STATEMENT_SCHEMA), first, last).collect()
    want = set()
    for year, month in itertools.product((2019, 2020, 2021), range(1, 13)):
        as_of = date(year, month, calendar.monthrange(year, month)[1])
        after = datetime(year, month, as_of.day, tzinfo=timezone.utc) + timedelta(days=1)
        known = [r for r in rows if r[4] < after and r[1] <= as_of and as_of >= first]
        for ticker in {r[0] for r in known}:
            ends = sorted({r[1] for r in known if r[0] == ticker})[-4:]

            def total(lines, item):
                values = [chosen([r for r in lines if r[:2] == (ticker, e)], item) for e in ends]
                return sum(values) / 1e6 if len(values) == 4 and None not in values else None

            want.add((as_of, ticker, ends[-1], total(known, "Total Revenue"), total(known, "Net Income"), total(rows, "Total Revenue")))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(w[3] is not None for w in want)


def panel_rows(spark, revenue):
    """A panel with only keys and revenue."""
    rows = [(i, t, q, v, *[None] * 6) for i, (t, q, v) in enumerate(revenue)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def test_percentiles_are_close_to_exact_shares(spark):
    rng = random.Random(4)
    quarters = ["2020Q1", "2020Q2", "2020Q3", "2020Q4", "2021Q1"]
    revenue = [(f"T{t}", q, 100.0 if k < 4 else 100 * (1 + rng.choice([0.1, 0.1, rng.gauss(0, 1)]))) for t in range(900) for k, q in enumerate(quarters)]
    basket = spark.createDataFrame([(f"T{t}", "US" if t % 3 else "DE", None) for t in range(890)] * 2, BASKET_SCHEMA)
    rows = history.growth_peer_percentile(panel_rows(spark, revenue), basket).collect()
    assert len(rows) == 900
    groups = defaultdict(list)
    for r in rows:
        groups[r.market, r.quarter].append(r.revenue_yoy)
    assert {m for m, _ in groups} == {"US", "DE", "unknown"}
    for r in rows:
        peers = groups[r.market, r.quarter]
        assert r.peers == len(peers)
        assert abs(r.percentile - sum(p <= r.revenue_yoy for p in peers) / len(peers)) <= 0.01


def split_cost(values, cuts, penalty):
    parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
    return sum(sum(abs(v - statistics.median(p)) for v in p) for p in parts) + penalty * len(cuts)


def test_best_split_equals_trying_every_split():
    rng = random.Random(7)
    for _ in range(60):
        values = [rng.gauss(rng.choice([0, 3]), 1) for _ in range(rng.randint(4, 16))]
        penalty = rng.choice([0.1, 1.0, 5.0])
        found = history.split_levels(values, penalty=penalty)
        cuts = [start for start, _, _ in found[1:]]
        every = [c for k in range(4) for c in itertools.combinations(range(4, len(values) - 3), k) if all(b - a >= 4 for a, b in zip(c, c[1:]))]
        assert split_cost(values, cuts, penalty) == pytest.approx(min(split_cost(values, c, penalty) for c in every))
        assert sum(n for _, n, _ in found) == len(values) and min(n for _, n, _ in found) >= 4


def test_a_lasting_change_of_unit_is_found_and_a_spike_is_not(spark):
    quarters = [f"{y}Q{q}" for y in range(2018, 2022) for q in range(1, 5)]
    changed = [("UNIT", q, 100.0 + k if k < 8 else 100_000.0 + k) for k, q in enumerate(quarters)]
    spiked = [("SPIKE", q, 9000.0 if k == 8 else 100.0) for k, q in enumerate(quarters)]
    short = [("SHORT", q, float(10**k)) for k, q in enumerate(quarters[:7])]
    other = [("ODD", "2020Q1", None), ("ODD", "2020Q2", -1.0), (None, "2020Q1", 5.0)]
    (row,) = history.revenue_level_shifts(panel_rows(spark, changed + spiked + short + other)).collect()
    assert (row.line_no, row.ticker, row.quarter, row.segment_rows) == (8, "UNIT", "2020Q1", 8)
    assert row.factor == pytest.approx(math.sqrt(100_011 * 100_012) / math.sqrt(103 * 104), rel=1e-6)


def test_tickers_with_one_series_are_found_as_by_comparing_all(spark):
    rng = random.Random(9)
    revenue, series = [], {}
    for t in range(40):
        if t % 4 == 1:  # the company before it under another ticker, in another currency, with some rounding
            start = rng.randint(0, 12)
            values = {q: v * 1.3 * (1 + rng.uniform(-4e-4, 4e-4)) for q, v in series[f"T{t - 1:02}"].items() if q >= start}
        else:
            values = {q: rng.uniform(50, 150) for q in range(24) if rng.random() < 0.97}
        series[f"T{t:02}"] = values
        revenue += [(f"T{t:02}", f"{2018 + q // 4}Q{q % 4 + 1}", v) for q, v in values.items()]
    growth = {t: {q: s[q] / s[q - 1] for q in s if q - 1 in s} for t, s in series.items()}
    want = set()
    for a, b in itertools.combinations(sorted(growth), 2):
        agreed = [q for q in growth[a] if q in growth[b] and abs(growth[a][q] - growth[b][q]) <= 0.001]
        runs = [(len(list(itertools.takewhile(lambda k: q + k in agreed, itertools.count()))), -q) for q in agreed]
        if runs and max(runs)[0] >= 8:
            n, q = max(runs)
            want.add((a, b, f"{2018 + -q // 4}Q{-q % 4 + 1}", n))
    assert {tuple(r) for r in history.ticker_changes(panel_rows(spark, revenue)).collect()} == want
    assert len(want) >= 4


def test_identities_equal_full_enumeration(spark):
    rng = random.Random(11)
    rows = []
    for t in range(60):
        a, b, c = (rng.uniform(1, 100) for _ in range(3))
        items = {"Gross": a + b, "Cost": a, "Profit": b, "Other": c, "Tiny": 0.0, "Same": a}
        if t % 30 == 0:
            items["Gross"] *= 2
        rows += [(f"T{t}", date(2020, 3, 31), i, repr(v), datetime(2020, 5, 1)) for i, v in items.items() if rng.random() < 0.97] * 2
    half = len(rows) // 2
    frames = [spark.createDataFrame(r, STATEMENT_SCHEMA) for r in (rows[:half], rows[half:])]
    got = {tuple(r)[:5] for r in history.statement_identities(*frames).collect()}
    values = defaultdict(dict)
    for t, _, item, v, _ in rows:
        values[t][item] = float(v)
    want = set()
    names = sorted({r[2] for r in rows})
    for p1, p2 in itertools.combinations(names, 2):
        for total in set(names) - {p1, p2}:
            counted = [v for v in values.values() if {p1, p2, total} <= v.keys() and min(abs(v[p1]), abs(v[p2])) > 0.01 * abs(v[total])]
            held = [v for v in counted if abs(v[p1] + v[p2] - v[total]) <= 0.01 * abs(v[total])]
            if len(counted) >= 30 and len(held) >= 0.95 * len(counted):
                want.add((p1, p2, total, len(counted), len(held)))
    assert got == want
    assert {w[:3] for w in want} == {("Cost", "Profit", "Gross"), ("Profit", "Same", "Gross")}
