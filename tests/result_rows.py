"""Comparing query results in tests."""

import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    """Collect a Spark DataFrame as sorted, normalized tuples."""
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(sql, data_dir, tables):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in res),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_rows, oracle_rows, tol=1e-6):
    assert len(spark_rows) == len(oracle_rows), (len(spark_rows), len(oracle_rows))
    for a, b in zip(spark_rows, oracle_rows):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= tol, (a, b)
            else:
                assert x == y, (a, b)
