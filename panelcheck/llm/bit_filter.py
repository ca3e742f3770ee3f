"""A filter of fixed size for ids: it lets every wanted one pass and keeps most others out of a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcheck.llm import files

#: 8 MB, whatever the number of ids; with very many, more unwanted ones pass.
BITS = 1 << 26


def _parts(ids: DataFrame, column: str) -> DataFrame:
    """The filter in parts of 4 kB, which Spark counts from 1; those without ids are missing."""
    place = F.pmod(column, F.lit(BITS)) + 1
    return ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))


def bit_filter(ids: DataFrame, column: str) -> np.ndarray:
    """One bit for each remainder of the ids; executors build its parts of 4 kB."""
    out = np.zeros(BITS // 8, np.uint8)
    for r in _parts(ids, column).collect():  # no more than the filter's size
        out[(r.part - 1) * 4096 : r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    return out


def maybe_in(bits: np.ndarray, ids: int | np.ndarray) -> bool | np.ndarray:
    at = ids % BITS
    return (bits[at >> 3] >> (at & 7) & 1) == 1


def split_by_filter(rows: DataFrame, own: Column, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose long ``own`` is surely not in ``column`` of ``ids``, and all others.

    Spark tests the bits itself, beside the rows, which are neither shuffled nor sent to Python.
    """
    parts = F.broadcast(files.stored(_parts(ids, column), "filter").toDF("_part", "_bits"))
    place = F.pmod(own, F.lit(BITS)) + 1
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.join(parts, F.bitmap_bucket_number(place) == F.col("_part"), "left")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return marked.filter(~found).select(rows.columns), marked.filter(found).select(rows.columns)
