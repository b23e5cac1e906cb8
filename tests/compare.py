"""Compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("patient_rows", "id_registry", "address_rows", "research_optouts", "match_reviews")


def normalise(v):
    if isinstance(v, Row):
        return tuple((k, normalise(x)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, dict):
        return tuple((k, normalise(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(normalise(tuple(r)) for r in df.collect())


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(normalise(tuple(r)) for r in cur.fetchall())


def json_rows(df: DataFrame, column: str) -> Counter:
    """Rows with one JSON column parsed, so spacing and escaping do not matter."""
    out = Counter()
    for r in df.collect():
        d = r.asDict()
        d[column] = json.dumps(json.loads(d[column]), sort_keys=False) if d[column] is not None else None
        out[normalise(tuple(d.values()))] += 1
    return out


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark: {only_a}\nonly duckdb: {only_b}"
