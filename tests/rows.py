"""Building small raw export tables by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from repeatlens import schema as S


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


_MONEY = {"subtotal", "total", "discount_amount", "refunded_amount", "lineitem_price"}


def raw(spark, rows: list[dict]):
    """A DataFrame with the raw export schema; unspecified columns are null."""
    names = [f.name for f in S.ORDER_LINES.fields]
    data = []
    for i, r in enumerate(rows):
        r = {"line_id": i, "export_file": "f1.csv", **r}
        data.append(tuple(money(r.get(n)) if n in _MONEY else r.get(n) for n in names))
    return spark.createDataFrame(data, S.ORDER_LINES)


def line(order, email, vendor, name, price, qty=1, **extra):
    return {"order_name": order, "email": email, "vendor": vendor, "lineitem_name": name,
            "lineitem_price": price, "lineitem_quantity": qty, **extra}


def header(order, email, vendor, name, price, paid, qty=1, status="paid", **extra):
    return line(order, email, vendor, name, price, qty, financial_status=status, paid_at=ts(paid),
                created_at=ts(paid), **extra)
