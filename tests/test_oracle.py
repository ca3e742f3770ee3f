"""Each query with SQL beside its code equals that SQL run by DuckDB over the same tables."""

from pathlib import Path

import duckdb
import pytest

from compare_rows import norm, rows_of
from panelcheck.plans import queries

LIBRARY = Path(__file__).resolve().parents[1] / "panelcheck"
SQL_FILES = sorted(LIBRARY.rglob("*.sql"))


def duck_rows(folder: Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(norm(x) for x in r) for r in out), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, data_dir, sql_file, scale):
    folder = data_dir / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    query = getattr(queries, sql_file.stem)
    got = rows_of(query(spark, str(folder)))
    want = duck_rows(folder, sql_file.read_text())
    assert len(got) == len(want)
    assert got == want
