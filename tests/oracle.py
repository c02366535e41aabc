"""Compare a Spark result with DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    return ("str", str(v))


def rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x) is True) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, root: str):
    got = spark_df.toPandas()
    want = duck(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows(got, list(got.columns)), rows(want, list(want.columns))
    for a, b in zip(g, w):
        if a != b:
            # allow tiny relative float differences
            for x, y in zip(a, b):
                if x != y:
                    assert x[0] == y[0] == "num" and math.isclose(x[1], y[1], rel_tol=1e-6, abs_tol=1e-9), (a, b)
