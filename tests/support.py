"""Helpers for comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

from vitrine.sources.tables import RETAIL_TABLES, table_path


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RETAIL_TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return int(ts.value // 1000)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalized(frame: pd.DataFrame, columns: list[str], integral: set[str] = frozenset()) -> Counter:
    rows = Counter()
    frame = frame[columns].copy()
    for col in integral:
        # Integer columns holding nulls come back from pandas as floats.
        frame[col] = frame[col].astype("object").map(lambda v: None if pd.isna(v) else int(v))
    for col in columns:
        if pd.api.types.is_datetime64_any_dtype(frame[col]):
            frame = frame.assign(**{col: frame[col].astype("object")})
    for rec in frame.itertuples(index=False, name=None):
        rows[tuple(_norm(_as_timestamp(v)) for v in rec)] += 1
    return rows


def _as_timestamp(value):
    # datetime.datetime values (from object columns) compare as pandas Timestamps.
    if hasattr(value, "isoformat") and not isinstance(value, (pd.Timestamp, str)):
        return pd.Timestamp(value)
    return value


def _split(rows: Counter) -> dict:
    """Group rows by their non-float values; floats are compared with a tolerance."""
    groups: dict = {}
    for row, n in rows.items():
        key = tuple(v if not isinstance(v, float) else "<f>" for v in row)
        floats = tuple(v for v in row if isinstance(v, float))
        groups.setdefault(key, []).extend([floats] * n)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)
    )


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    """The Spark DataFrame holds the same multiset of rows as the DuckDB query.

    Non-float values must match exactly; floats match to a relative 1e-9,
    since sums taken in another order differ in the last digits.
    """
    columns = spark_df.columns
    integral = {
        f.name for f in spark_df.schema.fields
        if f.dataType.typeName() in ("long", "integer", "short", "byte")
    }
    frame = spark_df.toPandas()
    # toPandas gives naive timestamps in the session time zone; make them instants.
    zone = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for col in columns:
        if pd.api.types.is_datetime64_any_dtype(frame[col]) and frame[col].dt.tz is None:
            frame[col] = frame[col].dt.tz_localize(zone, ambiguous="NaT", nonexistent="NaT")
    got = _split(normalized(frame, columns, integral))
    want_frame = duck_rows(data_dir, sql)
    assert list(want_frame.columns) == columns, (list(want_frame.columns), columns)
    want = _split(normalized(want_frame, columns, integral))
    missing = [k for k in want if k not in got or len(got[k]) != len(want[k])]
    extra = [k for k in got if k not in want]
    differing = [
        k for k in want
        if k in got and len(got[k]) == len(want[k])
        and not all(_close(a, b) for a, b in zip(got[k], want[k]))
    ]
    assert not missing and not extra and not differing, (
        f"{len(missing)} keys missing or miscounted, e.g. {missing[:3]}; "
        f"{len(extra)} unexpected, e.g. {extra[:3]}; "
        f"{len(differing)} with other values, e.g. "
        f"{[(k, got[k][:2], want[k][:2]) for k in differing[:2]]}"
    )
