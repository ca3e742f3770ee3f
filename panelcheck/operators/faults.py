"""Planting known faults in a panel from a table of keyed edits.

An edit names a ticker (exact text), an inclusive range of calendar quarters,
a field and an action: ``set``, ``set_null``, ``scale``, ``freeze`` or
``duplicate``.  It matches the panel rows of that ticker whose quarter is a
well-formed label inside the range.  Planting faults on purpose lets a user
measure how well the rules find them.

The single-action functions are joins and aggregations: each edit is
expanded into the quarter labels of its range, so edits meet panel rows in a
plain equi-join on (ticker, quarter) that yields only real matches (never
every row of a company against every edit of it); the winning change per
cell is aggregated, and the resulting patch joins back on ``line_no``.
``apply_fault_edits`` applies a whole table in edit order, where each edit
sees the result of the earlier ones; that order only matters within one
ticker, so the rows some edit touches are co-grouped with their ticker's
edits and replayed per ticker, while untouched rows pass straight through.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F, types as T

from panelcheck.functions.text import quarter_index, quarter_of_index
from panelcheck.schema import MEASURES

_NORMAL, _NULL, _NAN = 0, 1, 2

# The per-company replay runs in Python workers; ship this module's code with
# the task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _field_value(field_col: str = "field") -> Column:
    """The value of the column named in ``field`` on the current row."""
    expr = F.lit(None).cast("double")
    for m in MEASURES:
        expr = F.when(F.col(field_col) == F.lit(m), F.col(m)).otherwise(expr)
    return expr


def edit_quarters(edits: DataFrame) -> DataFrame:
    """One row per (edit, quarter label in its range); malformed or reversed ranges give none."""
    lo, hi = quarter_index("quarter_from"), quarter_index("quarter_to")
    ok = edits.filter(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
    idx = F.explode(F.sequence(quarter_index("quarter_from"), quarter_index("quarter_to")))
    return ok.select("*", idx.alias("_qi")).withColumn("_edit_quarter", quarter_of_index("_qi")).drop("_qi")


def _matches(panel: DataFrame, edits: DataFrame, actions: list[str], panel_cols: list[str]) -> DataFrame:
    """(panel columns, edit columns) for every (row, edit) pair where the edit matches the row."""
    p = panel.select(*panel_cols)
    e = edit_quarters(edits.filter(F.col("action").isin(actions))).select(
        F.col("edit_id"),
        F.col("ticker").alias("_e_ticker"),
        "_edit_quarter",
        "field",
        "action",
        "amount",
    )
    cond = (p["ticker"] == e["_e_ticker"]) & (p["quarter"] == e["_edit_quarter"])
    return p.join(e, cond, "inner")


def _apply_patch(panel: DataFrame, patch: DataFrame) -> DataFrame:
    """Joins per-cell changes back on ``line_no``.

    ``patch`` has one row per (line_no, field) with ``_kind`` 'set' (take
    ``_value``) or 'mul' (multiply by ``_value``).  Fields outside the
    measures are ignored.
    """
    wide = patch.filter(F.col("field").isin(MEASURES)).groupBy("line_no").agg(
        *[
            F.max(F.when(F.col("field") == m, F.lit(True))).alias(f"_has_{m}")
            for m in MEASURES
        ],
        *[F.max_by(F.col("_value"), F.when(F.col("field") == m, F.lit(1))).alias(f"_val_{m}") for m in MEASURES],
        *[F.max(F.when(F.col("field") == m, F.col("_kind"))).alias(f"_kind_{m}") for m in MEASURES],
    )
    joined = panel.join(wide, "line_no", "left")
    out = []
    for c in panel.columns:
        if c in MEASURES:
            has, val, kind = F.col(f"_has_{c}"), F.col(f"_val_{c}"), F.col(f"_kind_{c}")
            new = F.when(kind == "mul", F.col(c) * val).otherwise(val)
            out.append(F.when(F.coalesce(has, F.lit(False)), new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def inject_override(panel: DataFrame, edits: DataFrame) -> DataFrame:
    """Sets matched cells to ``amount`` ('set') or NULL ('set_null'); the highest edit_id decides per cell."""
    m = _matches(panel, edits, ["set", "set_null"], ["line_no", "ticker", "quarter"])
    value = F.when(F.col("action") == "set", F.col("amount"))
    patch = m.groupBy("line_no", "field").agg(F.max_by(value, F.col("edit_id")).alias("_value")).withColumn(
        "_kind", F.lit("set")
    )
    return _apply_patch(panel, patch)


def inject_spike(panel: DataFrame, edits: DataFrame) -> DataFrame:
    """Multiplies matched cells by the product of every matching 'scale' amount; NULL and NaN stay."""
    m = _matches(panel, edits, ["scale"], ["line_no", "ticker", "quarter"])
    patch = m.groupBy("line_no", "field").agg(F.product("amount").alias("_value")).withColumn("_kind", F.lit("mul"))
    return _apply_patch(panel, patch)


def inject_freeze(panel: DataFrame, edits: DataFrame) -> DataFrame:
    """Holds each 'freeze' edit's field at its anchor's value: the first matched row by quarter, then line_no.

    Anchors come from the unedited panel; when several freezes match a cell
    the highest edit_id decides.
    """
    m = _matches(panel, edits, ["freeze"], ["line_no", "ticker", "quarter", *MEASURES])
    m = m.withColumn("_cell", _field_value())
    anchors = m.groupBy("edit_id").agg(
        F.min_by(F.col("_cell"), F.struct(F.col("quarter"), F.col("line_no"))).alias("_anchor")
    )
    m = m.select("line_no", "field", "edit_id").join(anchors, "edit_id")
    patch = m.groupBy("line_no", "field").agg(F.max_by(F.col("_anchor"), F.col("edit_id")).alias("_value"))
    return _apply_patch(panel, patch.withColumn("_kind", F.lit("set")))


def inject_duplicate(panel: DataFrame, edits: DataFrame) -> DataFrame:
    """Appends one exact copy of each row per matching 'duplicate' edit, tagged with that edit's id.

    Original rows carry ``copy_edit_id`` 0; copies keep their source line_no.
    """
    cols = panel.columns
    m = _matches(panel, edits, ["duplicate"], cols)
    copies = m.select(*cols, F.col("edit_id").cast("bigint").alias("copy_edit_id"))
    return panel.withColumn("copy_edit_id", F.lit(0).cast("bigint")).unionByName(copies)


# --- ordered application -----------------------------------------------------


def _replay_ticker(rows: pd.DataFrame, edits: pd.DataFrame) -> pd.DataFrame:
    """Applies one ticker's edits in edit_id order to its touched rows.

    Measures arrive as a value and a kind (normal, NULL or NaN), since Arrow
    would fold NaN into NULL.  Copies are appended after the rows they copy,
    so "first matched row" orders by quarter, line_no, then creation order.
    """
    if rows.empty:
        return rows
    # a fixed order, so a retried task numbers the rows the same way
    order = [c for c in ["quarter", "line_no", *[f"_k_{m}" for m in MEASURES], *[f"_v_{m}" for m in MEASURES]] if c in rows]
    rows = rows.sort_values(order, kind="mergesort", na_position="last").reset_index(drop=True).copy()
    rows["_born"] = np.arange(len(rows), dtype="int64")
    for e in edits.sort_values("edit_id").itertuples(index=False):
        lo, hi = e.from_idx, e.to_idx
        if pd.isna(lo) or pd.isna(hi):
            continue
        hit = rows["_qidx"].notna() & (rows["_qidx"] >= lo) & (rows["_qidx"] <= hi)
        if not hit.any():
            continue
        if e.action == "duplicate":
            new = rows[hit].copy()
            new["copy_edit_id"] = int(e.edit_id)
            new["_born"] = np.arange(len(rows), len(rows) + len(new), dtype="int64")
            rows = pd.concat([rows, new], ignore_index=True)
            continue
        f = e.field
        if f not in MEASURES:
            continue
        v, k = f"_v_{f}", f"_k_{f}"
        amount = e.amount
        if e.action == "set":
            if pd.isna(amount):
                rows.loc[hit, k] = _NULL
            else:
                rows.loc[hit, v] = float(amount)
                rows.loc[hit, k] = _NORMAL
        elif e.action == "set_null":
            rows.loc[hit, k] = _NULL
        elif e.action == "scale":
            if pd.isna(amount):
                rows.loc[hit, k] = _NULL
            else:
                normal = hit & (rows[k] == _NORMAL)
                with np.errstate(invalid="ignore", over="ignore"):
                    prod = rows.loc[normal, v] * float(amount)
                rows.loc[normal, v] = prod
                nan = normal & rows[v].isna()
                rows.loc[nan, k] = _NAN
                rows.loc[nan, v] = 0.0
        elif e.action == "freeze":
            first = rows[hit].sort_values(["quarter", "line_no", "_born"], kind="mergesort").index[0]
            rows.loc[hit, v] = rows.at[first, v]
            rows.loc[hit, k] = rows.at[first, k]
    return rows.drop(columns=["_born"])


def apply_fault_edits(panel: DataFrame, edits: DataFrame) -> DataFrame:
    """Applies every edit in ascending edit_id, each to the result of the earlier ones.

    Output: the panel columns plus ``copy_edit_id`` (0 for original rows, the
    creating edit's id for copies).  A 'duplicate' copies every currently
    matched row, earlier copies included; 'freeze' takes the first matched
    row's current value.
    """
    cols = panel.columns
    e = edits.select(
        "edit_id",
        "ticker",
        quarter_index("quarter_from").cast("double").alias("from_idx"),
        quarter_index("quarter_to").cast("double").alias("to_idx"),
        "field",
        "action",
        "amount",
    )
    p = panel.withColumn("_qidx", quarter_index("quarter").cast("double"))
    keys = edit_quarters(edits).select(F.col("ticker").alias("_e_ticker"), "_edit_quarter").distinct()
    cond = (p["ticker"] == keys["_e_ticker"]) & (p["quarter"] == keys["_edit_quarter"])
    touched_keys = p.join(keys, cond, "left_semi")
    untouched = p.join(keys, cond, "left_anti").drop("_qidx").withColumn("copy_edit_id", F.lit(0).cast("bigint"))

    encoded = touched_keys.select(
        *[c for c in cols if c not in MEASURES],
        "_qidx",
        *[F.when(F.isnan(m), F.lit(0.0)).otherwise(F.col(m)).alias(f"_v_{m}") for m in MEASURES],
        *[
            F.when(F.col(m).isNull(), F.lit(_NULL)).when(F.isnan(m), F.lit(_NAN)).otherwise(F.lit(_NORMAL)).alias(f"_k_{m}")
            for m in MEASURES
        ],
        F.lit(0).cast("bigint").alias("copy_edit_id"),
    )
    out_schema = T.StructType(list(encoded.schema.fields))

    names = [f.name for f in out_schema.fields]

    def replay(rows: pd.DataFrame, ticker_edits: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or ticker_edits.empty:
            return rows.reindex(columns=names)
        return _replay_ticker(rows, ticker_edits)[names]

    replayed = (
        encoded.groupBy("ticker")
        .cogroup(e.groupBy("ticker"))
        .applyInPandas(replay, schema=out_schema)
    )
    decoded = replayed.select(
        *[
            (
                F.when(F.col(f"_k_{c}") == _NULL, F.lit(None).cast("double"))
                .when(F.col(f"_k_{c}") == _NAN, F.lit(float("nan")))
                .otherwise(F.col(f"_v_{c}"))
                .alias(c)
            )
            if c in MEASURES
            else F.col(c)
            for c in cols
        ],
        "copy_edit_id",
    )
    return untouched.unionByName(decoded)
