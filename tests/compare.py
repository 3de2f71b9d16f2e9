"""Compare a Spark result with a DuckDB reference query over the same tables."""

import math

import duckdb

TABLES = ("dump_lines", "saved_state", "namespaces")


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(
        ("f", round(v, 6)) if isinstance(v, float) else ("v", "" if v is None else str(v))
        for v in row
    )


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(spark_rows, duck, rel=1e-9):
    """True when both are the same multiset of rows, floats within ``rel``."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(r) for r in duck), key=_key)
    if len(left) != len(right):
        return False, f"{len(left)} rows vs {len(right)} reference rows"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, ""
