"""Compare a Spark job with its reference SQL run in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(map(norm, v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral_value() or True else str(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in cur.fetchall()]


def compare(spark_df, con, sql, columns=None, float_tol=1e-6):
    """Returns (ok, message). Floats are compared after rounding to 9 significant digits."""
    columns = columns or spark_df.columns
    a = Counter(rows_of_spark(spark_df, columns))
    b = Counter(rows_of_sql(con, sql, columns))
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
                   f"only in spark: {only_a}; only in sql: {only_b}")
