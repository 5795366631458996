"""Small hand-made marketplace tables for tests.

All ids, names and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    money_cols = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    data = [
        tuple(money(r.get(f.name)) if f.name in money_cols else r.get(f.name) for f in schema.fields) for r in rows
    ]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows: list[dict]) -> Tables:
    """Tables with the given rows; tables not named are empty."""
    return Tables.from_frames(spark, **{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})
