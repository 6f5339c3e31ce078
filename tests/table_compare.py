"""Compare a Spark result with checking SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

PROJECT_TABLES = ("scout_files", "play_log", "match_sheets", "player_aliases", "grade_labels")


def data_root() -> Path:
    """The folder that holds one folder of tables for each size."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_frame(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    """A comparable form of one cell: NaN/NA as None, floats to 9 places, arrays as tuples."""
    if value is None:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if type(value).__name__ in ("NAType", "NaTType"):
        return None
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    return value


def rows_of(pdf, columns):
    rows = [tuple(_normal(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str):
    """The Spark result equals the checking SQL result as a multiset of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    expected_pdf = duckdb_frame(sql, tables_dir)
    assert list(expected_pdf.columns) == columns, (list(expected_pdf.columns), columns)
    expected = rows_of(expected_pdf, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
