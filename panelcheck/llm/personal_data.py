"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Built-in column expressions only, so texts never leave the JVM. Positions count code points from 0; ends
are exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"
#: Characters on either side of a span that count as its context, and what a context word adds to its score.
CONTEXT, CONTEXT_SCORE = 40, 0.3
#: Long texts are looked up in blocks of this many characters, so a look-up does not read the text from its start.
BLOCK = 512


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    at = F.sequence(F.lit(1), F.length(digits))
    reverse = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(at, F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 modulo 97 (ISO 13616)."""
    packed = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + letter) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """``hint``: text without which the pattern cannot match; ``score`` before context; ``words``: what raises it."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    words: str


#: Account numbers in one piece or in groups of four; words in capitals that follow do not belong to them.
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: (?=[A-Z ]{0,9}[0-9])[A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"

# Patterns are anchored where a run of their characters starts and written without backtracking, so they find
# what the plain greedy pattern finds, in time linear in the text.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), 0.8, "mail|contact|write|address"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda m: F.forall(F.split(m, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255), 0.6, "address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", "", lambda m: luhn(_digits(m)), 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", IBAN, "", mod97, 0.7, "iban|account|bank|transfer"),
    Kind("local_phone", r"(?<![0-9+(. -])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])", "0", lambda m: F.length(_digits(m)).between(9, 12), 0.4, "phone|call|tel|mobile"),
]
#: Kinds that are reported whatever their context.
BASE_KINDS = ("email", "ip", "card", "phone")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running_sums(numbers: Column) -> Column:
    """Sums up to each element. Every step adds the sum that ends twice as far back, so no list is copied per element."""
    distances = F.array(*[F.lit(1 << k) for k in range(31)])

    def step(sums: Column, distance: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - distance), F.lit(0)))

    return _with(numbers, lambda n: F.aggregate(F.filter(distances, lambda d: d < F.size(n)), n, step))


def _hits(text: Column, pattern: str) -> Column:
    """Every match of a pattern with its start: the texts between matches give the positions."""

    def place(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        ends = _running_sums(F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)))
        return F.zip_with(hits, ends, lambda hit, end: F.struct((end - F.length(hit)).alias("start"), hit.alias("hit")))

    return _with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, place(hits)))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    def cut(blocks: Column, at: Column, size: Column) -> Column:
        block = F.floor(at / BLOCK).cast("int")
        return F.substr(F.concat_ws("", F.get(blocks, block), F.get(blocks, block + 1)), at % BLOCK + 1, size)

    def span(x: Column, blocks: Column) -> Column:
        left = F.greatest(x["start"] - CONTEXT, F.lit(0))
        end = x["start"] + F.length(x["hit"])
        near = F.concat(cut(blocks, left, x["start"] - left), x["hit"], cut(blocks, end, F.lit(CONTEXT)))
        bonus = F.when(near.rlike(rf"(?i)\b(?:{kind.words})"), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), F.least(F.lit(1.0), bonus + kind.score).alias("score"))

    def scored(hits: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.when(F.size(hits) > 0, _with(blocks, lambda b: F.transform(hits, lambda x: span(x, b))))

    found = _with(F.filter(_hits(text, kind.pattern), lambda x: kind.valid(x["hit"])), scored)
    return F.coalesce(F.when(F.contains(text, F.lit(kind.hint)), found).cast(f"array<{SPAN}>"), F.array().cast(f"array<{SPAN}>"))


def find_personal_data(df: DataFrame, text: str = "text", min_score: float = 0.6) -> DataFrame:
    """Adds ``spans``: per row an array of (start, rank, end, kind, score), ordered by start, then kind.

    Matches of one kind never overlap; those of two kinds may. The four base kinds stay whatever their score,
    others from ``min_score`` on. NULL and empty texts have no spans. All rows and other columns are kept; an
    existing ``spans`` column is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    every = F.concat(*[_spans(body, kind, rank) for rank, kind in enumerate(KINDS)])
    keep = F.filter(every, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= min_score))
    return df.withColumn("spans", F.array_sort(keep))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces each span by its kind in square brackets; of overlapping spans, the first names the whole.

    Needs the ``spans`` of :func:`find_personal_data`. NULL texts stay NULL.
    """
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        between = F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        pieces = F.when(s["start"] >= acc["at"], F.array(between, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], F.coalesce(pieces, F.array().cast("array<string>"))).alias("out"))

    def close(acc: Column) -> Column:
        return F.concat(F.array_join(acc["out"], ""), F.substr(F.col(text), acc["at"] + 1))

    masked = F.aggregate(F.col("spans"), empty, step, close)
    return df.withColumn(text, F.when(F.size("spans") > 0, masked).otherwise(F.col(text)))
