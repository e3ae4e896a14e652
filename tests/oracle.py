"""Run reference SQL with DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _same_kind(a, b):
    """Dates may come back from pandas as midnight datetimes."""
    import datetime as dt

    def is_date(x):
        return isinstance(x, dt.date) and not isinstance(x, dt.datetime)

    if is_date(a) and isinstance(b, dt.datetime):
        return a, b.date()
    if is_date(b) and isinstance(a, dt.datetime):
        return a.date(), b
    return a, b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (1, f"{v:.4f}") for v in row)


def _is_midnight_date_col(col, spark_df) -> bool:
    return spark_df.schema[col].dataType.simpleString() == "date"


def assert_same_rows(spark_df, duck: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    cols = spark_df.columns
    assert sorted(c.lower() for c in duck.columns) == sorted(c.lower() for c in cols), (list(duck.columns), cols)
    duck = duck.rename(columns={c: next(x for x in cols if x.lower() == c.lower()) for c in duck.columns})
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck, cols)
    assert len(left) == len(right), (len(left), len(right))
    kidx = [cols.index(k) for k in key]
    def keyed(r):
        return tuple(_same_kind(r[i], r[i])[0] if not hasattr(r[i], "date") else
                     (r[i].date() if _is_midnight_date_col(cols[i], spark_df) else r[i]) for i in kidx)

    lmap = {keyed(r): r for r in left}
    rmap = {keyed(r): r for r in right}
    assert len(lmap) == len(left), "key not unique in Spark result"
    assert set(lmap) == set(rmap), list(set(lmap) ^ set(rmap))[:5]
    for k, lr in lmap.items():
        rr = rmap[k]
        for c, a, b in zip(cols, lr, rr):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, c, a, b)
                else:
                    assert abs(a - b) <= rel * max(1.0, abs(a), abs(b)), (k, c, a, b)
            elif isinstance(a, list) or isinstance(b, list) or hasattr(b, "tolist"):
                av = list(a) if a is not None else None
                bv = list(b.tolist() if hasattr(b, "tolist") else b) if b is not None else None
                assert (av is None) == (bv is None), (k, c)
                if av is not None:
                    assert len(av) == len(bv) and all(abs(x - y) <= rel * max(1.0, abs(x)) for x, y in zip(av, bv)), (k, c)
            else:
                a, b = _same_kind(a, b)
                assert a == b, (k, c, a, b)
