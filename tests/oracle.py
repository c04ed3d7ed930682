"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("contact_base", "suppression_entries", "sms_log", "ivr_log", "call_log", "whatsapp_log", "lead_rows",
          "mail_messages", "mail_routes", "report_cells", "sales_loaded", "lead_deliveries", "purchase_phones", "embeddings")


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(tables_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = [tuple(_norm(v) for v in r) for r in s_rows]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
