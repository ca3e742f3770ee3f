"""Fault planting against a direct, row-by-row reading of the edit semantics."""

import re

import pytest

from compare_rows import norm
from panelcheck.operators import faults, reports, rules
from panelcheck.schema import FAULT_EDITS_SCHEMA, MEASURES, PANEL_SCHEMA
from panelcheck.sources.tables import read_table

QUARTER = re.compile(r"^[0-9]{4}Q[1-4]$")
COLS = [f.name for f in PANEL_SCHEMA.fields]


def qidx(q):
    if q is None or not QUARTER.match(q):
        return None
    return int(q[:4]) * 4 + int(q[5]) - 1


def matches(row, e):
    i, lo, hi = qidx(row["quarter"]), qidx(e["quarter_from"]), qidx(e["quarter_to"])
    return row["ticker"] is not None and row["ticker"] == e["ticker"] and i is not None and lo is not None and lo <= i <= hi


def brute_apply(panel_rows, edit_rows):
    rows = [dict(r, copy_edit_id=0, _born=n) for n, r in enumerate(panel_rows)]
    for e in sorted(edit_rows, key=lambda e: e["edit_id"]):
        hit = [r for r in rows if matches(r, e)]
        if not hit:
            continue
        if e["action"] == "duplicate":
            born = len(rows)
            for k, r in enumerate(hit):
                rows.append(dict(r, copy_edit_id=e["edit_id"], _born=born + k))
            continue
        f = e["field"]
        if f not in MEASURES:
            continue
        if e["action"] == "set":
            for r in hit:
                r[f] = e["amount"]
        elif e["action"] == "set_null":
            for r in hit:
                r[f] = None
        elif e["action"] == "scale":
            for r in hit:
                r[f] = None if r[f] is None or e["amount"] is None else r[f] * e["amount"]
        elif e["action"] == "freeze":
            anchor = min(hit, key=lambda r: (r["quarter"], r["line_no"], r["_born"]))
            value = anchor[f]
            for r in hit:
                r[f] = value
    return rows


def as_rows(df):
    return [r.asDict() for r in df.collect()]


def bag(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


def edits_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c.name) for c in FAULT_EDITS_SCHEMA.fields) for r in rows], FAULT_EDITS_SCHEMA)


def panel_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in COLS) for r in rows], PANEL_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_fault_edits_matches_direct_replay(spark, data_dir, scale):
    p = read_table(spark, str(data_dir / scale), "quarter_panel")
    e = read_table(spark, str(data_dir / scale), "fault_edits")
    want = brute_apply(as_rows(p), as_rows(e))
    got = as_rows(faults.apply_fault_edits(p, e))
    cols = COLS + ["copy_edit_id"]
    assert bag(got, cols) == bag(want, cols)


def base_rows():
    # made-up panel rows for the test: one company over four quarters, a NaN and a NULL cell
    out = []
    for i, q in enumerate(["2020Q1", "2020Q2", "2020Q3", "2020Q4"], start=1):
        out.append(dict(line_no=i, ticker="AAA", quarter=q, revenue_mm=100.0 * i, net_income_mm=10.0,
                        total_equity_mm=50.0, total_assets_mm=90.0, shares_out_mm=5.0, eps_reported=2.0,
                        quarter_end_price=10.0 + i))
    out[1]["revenue_mm"] = float("nan")
    out[2]["quarter_end_price"] = None
    out.append(dict(out[0], line_no=9, quarter="2020-Q1"))
    out.append(dict(out[0], line_no=10, ticker="aaa"))
    return out


OVERLAPPING = [
    dict(edit_id=1, ticker="AAA", quarter_from="2020Q1", quarter_to="2020Q2", field=None, action="duplicate"),
    dict(edit_id=2, ticker="AAA", quarter_from="2020Q1", quarter_to="2020Q4", field="revenue_mm", action="scale", amount=2.0),
    dict(edit_id=3, ticker="AAA", quarter_from="2020Q2", quarter_to="2020Q2", field="revenue_mm", action="set", amount=7.0),
    dict(edit_id=4, ticker="AAA", quarter_from="2020Q1", quarter_to="2020Q1", field=None, action="duplicate"),
    dict(edit_id=5, ticker="AAA", quarter_from="2020Q2", quarter_to="2020Q4", field="quarter_end_price", action="freeze"),
    dict(edit_id=6, ticker="AAA", quarter_from="2020Q3", quarter_to="2020Q3", field="net_income_mm", action="set_null"),
    dict(edit_id=7, ticker="ZZZ", quarter_from="2020Q1", quarter_to="2020Q4", field="revenue_mm", action="set", amount=1.0),
    dict(edit_id=8, ticker="AAA", quarter_from="2020Q1", quarter_to="2020Q1", field=None, action="scale", amount=3.0),
]


def test_ordered_edits_on_made_up_rows(spark):
    rows, eds = base_rows(), OVERLAPPING
    got = as_rows(faults.apply_fault_edits(panel_df(spark, rows), edits_df(spark, eds)))
    want = brute_apply(rows, eds)
    cols = COLS + ["copy_edit_id"]
    assert bag(got, cols) == bag(want, cols)
    # 2020Q1 was copied by edit 1, then both copies by edit 4: four rows
    assert sum(1 for r in got if r["quarter"] == "2020Q1" and r["ticker"] == "AAA") == 4
    q2 = [r for r in got if r["quarter"] == "2020Q2"]
    assert all(r["revenue_mm"] == 7.0 for r in q2)


def brute_override(rows, eds):
    out = []
    for r in rows:
        r = dict(r)
        for f in MEASURES:
            hits = [e for e in eds if e["action"] in ("set", "set_null") and e["field"] == f and matches(r, e)]
            if hits:
                e = max(hits, key=lambda e: e["edit_id"])
                r[f] = e["amount"] if e["action"] == "set" else None
        out.append(r)
    return out


def brute_spike(rows, eds):
    out = []
    for r in rows:
        r = dict(r)
        for f in MEASURES:
            for e in eds:
                if e["action"] == "scale" and e["field"] == f and matches(r, e):
                    r[f] = None if r[f] is None or e["amount"] is None else r[f] * e["amount"]
        out.append(r)
    return out


def brute_freeze(rows, eds):
    out = [dict(r) for r in rows]
    for f in MEASURES:
        for r, orig in zip(out, rows):
            hits = [e for e in eds if e["action"] == "freeze" and e["field"] == f and matches(orig, e)]
            if hits:
                e = max(hits, key=lambda e: e["edit_id"])
                anchor = min((x for x in rows if matches(x, e)), key=lambda x: (x["quarter"], x["line_no"]))
                r[f] = anchor[f]
    return out


def brute_duplicate(rows, eds):
    out = [dict(r, copy_edit_id=0) for r in rows]
    for e in eds:
        if e["action"] == "duplicate":
            out += [dict(r, copy_edit_id=e["edit_id"]) for r in rows if matches(r, e)]
    return out


@pytest.mark.parametrize(
    "fn,brute,extra",
    [
        (faults.inject_override, brute_override, []),
        (faults.inject_spike, brute_spike, []),
        (faults.inject_freeze, brute_freeze, []),
        (faults.inject_duplicate, brute_duplicate, ["copy_edit_id"]),
    ],
    ids=["override", "spike", "freeze", "duplicate"],
)
def test_single_action_edits(spark, data_dir, fn, brute, extra):
    cols = COLS + extra
    for rows, eds in [(base_rows(), OVERLAPPING)] + [
        (as_rows(read_table(spark, str(data_dir / s), "quarter_panel")), as_rows(read_table(spark, str(data_dir / s), "fault_edits")))
        for s in ("sf0.01", "odd")
    ]:
        got = as_rows(fn(panel_df(spark, rows), edits_df(spark, eds)))
        assert bag(got, cols) == bag(brute(rows, eds), cols)


def test_planted_faults_are_found_and_diffed(spark):
    rows = base_rows()
    p = panel_df(spark, rows)
    eds = [dict(edit_id=1, ticker="AAA", quarter_from="2020Q3", quarter_to="2020Q3", field="total_equity_mm", action="set", amount=-5.0)]
    e = edits_df(spark, eds)
    before = rules.exception_report(p)
    after = rules.exception_report(faults.apply_fault_edits(p, e), order_by=("line_no", "copy_edit_id"))
    recall = reports.planted_fault_recall(e, reports.new_flags(before, after)).collect()
    assert recall[0].caught and recall[0].new_types == ["NEGATIVE_EQUITY_OR_REVENUE"]
    diff = reports.report_diff(before, after).collect()
    assert [(d.change, d.n, d.reason) for d in diff] == [("added", 1, "Negative total equity (-5.0mm)")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recall_counts_new_flags_inside_each_edit_range(spark, data_dir, scale):
    from collections import Counter

    p = read_table(spark, str(data_dir / scale), "quarter_panel")
    e = read_table(spark, str(data_dir / scale), "fault_edits")
    before = rules.exception_report(p)
    after = rules.exception_report(faults.apply_fault_edits(p, e), order_by=("line_no", "copy_edit_id"))
    b = Counter(tuple(r) for r in before.collect())
    a = Counter(tuple(r) for r in after.collect())
    new = [k for k in a if a[k] > b.get(k, 0)]
    want = {}
    for ed in as_rows(e):
        types = sorted({k[2] for k in new if k[0] == ed["ticker"] and qidx(k[1]) is not None
                        and qidx(ed["quarter_from"]) is not None and qidx(ed["quarter_to"]) is not None
                        and qidx(ed["quarter_from"]) <= qidx(k[1]) <= qidx(ed["quarter_to"])})
        want[ed["edit_id"]] = (bool(types), types)
    got = {r.edit_id: (r.caught, r.new_types) for r in reports.planted_fault_recall(e, reports.new_flags(before, after)).collect()}
    assert got == want
    diff = {(r.ticker, r.quarter, r.exception_type, r.reason): (r.change, r.n) for r in reports.report_diff(before, after).collect()}
    want_diff = {k: ("added" if a[k] > b[k] else "removed", abs(a[k] - b[k])) for k in set(a) | set(b) if a[k] != b[k]}
    assert diff == want_diff
