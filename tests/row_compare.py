"""Rows of Spark and DuckDB results in one comparable form."""

import os
from decimal import Decimal

TABLES = ("person", "address", "arrears", "case_notes", "dependents", "changes", "history",
          "registrations", "areas", "value_sets")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, table_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res), key=repr)
