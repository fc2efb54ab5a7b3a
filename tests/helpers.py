import datetime as dt
import math

import duckdb

TABLES = ["weblog_messages", "weblog_archive", "log_lines", "speed_batches", "counter_writes", "product_list", "referrer_list"]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
