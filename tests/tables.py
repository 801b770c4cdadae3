"""Write tiny tables with the declared schemas, so named queries can run on hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from quarry.sources.schemas import SCHEMAS

_folders = itertools.count()


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.LongType):
        return pa.int64()
    if isinstance(kind, T.IntegerType):
        return pa.int32()
    if isinstance(kind, T.StringType):
        return pa.string()
    if isinstance(kind, T.DateType):
        return pa.date32()
    if isinstance(kind, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(kind, T.BooleanType):
        return pa.bool_()
    if isinstance(kind, T.DecimalType):
        return pa.decimal128(kind.precision, kind.scale)
    raise TypeError(kind)


def write_tables(spark: SparkSession, base, **rows) -> str:
    """Write every declared table under a new folder of ``base``; tables not given are empty."""
    root = f"{base}/tables{next(_folders)}"
    os.makedirs(root)
    for name, schema in SCHEMAS.items():
        arrow = pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in schema.fields])
        data = [dict(zip(schema.names, r)) for r in rows.get(name, [])]
        pq.write_table(pa.Table.from_pylist(data, schema=arrow), f"{root}/{name}.parquet")
    return root


def day(n: int, start: dt.date = dt.date(2023, 3, 1)) -> dt.date:
    """Day ``n`` of a run of consecutive days (day 1 is ``start``)."""
    return start + dt.timedelta(days=n - 1)


def ts(d: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, hour)


def money(x: str) -> Decimal:
    return Decimal(x)
