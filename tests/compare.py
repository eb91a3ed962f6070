"""Compare a Spark result with rows computed by DuckDB SQL over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["can_samples", "fcds_samples", "can_wire", "fcds_wire", "speed_store"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp() * 1_000_000)
    if hasattr(v, "toordinal") and not hasattr(v, "hour"):
        return v.toordinal()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf_rows = df.collect()
    return df.columns, [tuple(r) for r in pdf_rows]


def _split(row: tuple, digits: int) -> tuple[tuple, tuple]:
    """Exact part (everything but floats) and float part."""
    exact, approx = [], []
    for v in row:
        n = _norm(v, 17)
        if isinstance(n, float):
            exact.append("~")
            approx.append(n)
        else:
            exact.append(n)
    return tuple(exact), tuple(approx)


def same_multiset(a: list[tuple], b: list[tuple], digits: int = 9) -> tuple[bool, str]:
    """Equal as multisets; doubles compare with relative tolerance 10^-digits
    (summation order differs between engines)."""
    ga: dict = {}
    gb: dict = {}
    for rows, groups in ((a, ga), (b, gb)):
        for r in rows:
            k, f = _split(r, digits)
            groups.setdefault(k, []).append(f)
    bad = []
    for k in set(ga) | set(gb):
        xs, ys = sorted(ga.get(k, [])), sorted(gb.get(k, []))
        if len(xs) != len(ys):
            bad.append((k, len(xs), len(ys)))
            continue
        for x, y in zip(xs, ys):
            if not all(
                (isinstance(p, str) and p == q) or math.isclose(p, q, rel_tol=10.0 ** -digits, abs_tol=1e-12)
                for p, q in zip(x, y)
            ):
                bad.append((k, x, y))
                break
    if not bad:
        return True, ""
    return False, f"rows {len(a)} vs {len(b)}; differing groups {bad[:5]}"
