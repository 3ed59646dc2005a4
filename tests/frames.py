"""Helpers to compare result tables as multisets of normalised rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

RAW_TABLES = ("features_attributes", "features_financials", "feature_clickstream", "lms_loan_daily",
              "score_log", "candidate_scores", "model_metadata")


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalise(rows, columns, digits: int = 9):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 9):
    return normalise([r.asDict() for r in df.collect()], df.columns, digits)


def duck_rows(sql: str, root: str, columns, digits: int = 9):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = [dict(zip(names, r)) for r in res.fetchall()]
    return normalise(rows, columns, digits)


def first_difference(a, b, limit: int = 3):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit], "only_sql": sorted(sb - sa, key=repr)[:limit],
            "n_spark": len(a), "n_sql": len(b)}
