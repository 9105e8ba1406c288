"""Column expressions that clean raw sales text.

All of them are Catalyst expressions, so they run inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six sales columns of a raw line, in file order.
SALES_COLUMNS = [
    "order_id",
    "product",
    "quantity_ordered",
    "price_each",
    "order_date",
    "purchase_address",
]

# Label of the rows landed by the first CSV load, and of the late correction batch.
FIRST_LOAD_LABEL = "carga inicial CSV"
LATE_BATCH_LABEL = "libro oculto 2019"

# Accepted order date layouts: the exact shape as a regex, and where the fields sit
# (1-based start, length) for year, month, day, hour, minute and second. A
# two-digit year means 2000 + yy.
ORDER_DATE_LAYOUTS = [
    ("MM/dd/yy HH:mm", r"^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z",
     {"year": (7, 2), "month": (1, 2), "day": (4, 2), "hour": (10, 2), "minute": (13, 2)}),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
     {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hour": (12, 2), "minute": (15, 2),
      "second": (18, 2)}),
]

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def normalized_names(names: Iterable[str], lower: bool = False) -> list[str]:
    """Column names with each space and hyphen turned into ``_``.

    Raises when two names would collide, ignoring case.
    """
    out = []
    for n in names:
        m = n.replace(" ", "_").replace("-", "_")
        out.append(m.lower() if lower else m)
    folded = [m.lower() for m in out]
    if len(set(folded)) != len(folded):
        raise ValueError(f"column names collide after normalising: {out}")
    return out


def normalize_names(df: DataFrame, lower: bool = False) -> DataFrame:
    return df.toDF(*normalized_names(df.columns, lower=lower))


def stamp_lineage(df: DataFrame, load_time: Column | object, source_label: str) -> DataFrame:
    """Add the load time and a source label to every row."""
    ts = load_time if isinstance(load_time, Column) else F.lit(load_time)
    return df.withColumns(
        {
            "ingestion_time": ts.cast("timestamp"),
            "source_system": F.lit(source_label),
        }
    )


def _trim_spaces(c: Column) -> Column:
    # trim() strips the space character only; tabs stay.
    return F.trim(c)


def parse_integer(c: Column, data_type: str = "int") -> Column:
    """Plain decimal digits with an optional sign, spaces trimmed; else NULL."""
    t = _trim_spaces(c)
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(data_type))


def parse_decimal(c: Column, data_type: str = "decimal(12,2)") -> Column:
    """Digits with an optional sign and decimal point, spaces trimmed; else NULL."""
    t = _trim_spaces(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast(data_type))


def parse_order_ts(c: Column, layouts=ORDER_DATE_LAYOUTS) -> Column:
    """The first accepted layout that matches exactly and names a real time; else NULL.

    The fields of a matching text are fixed-width digits, so they are cut out
    and assembled with ``try_make_timestamp`` (NULL for e.g. February 30 or hour
    24) instead of going through a date-format parser for every row.
    """
    candidates = []
    for _, regex, fields in layouts:
        def part(name: str, default: int = 0) -> Column:
            if name not in fields:
                return F.lit(default)
            start, length = fields[name]
            return F.substring(c, start, length).cast("int")

        year = part("year")
        if fields["year"][1] == 2:
            year = year + 2000
        # make_timestamp reads second 60 as the next minute; a time of day does not.
        valid = c.rlike(regex) & (part("second") < 60)
        candidates.append(
            F.when(
                valid,
                F.try_make_timestamp(
                    year, part("month"), part("day"), part("hour"), part("minute"), part("second")
                ),
            )
        )
    return F.coalesce(*candidates)


def address_city(address: Column) -> Column:
    """Second comma-separated part of an address, spaces trimmed; NULL if missing."""
    return F.trim(F.get(F.split(address, ","), 1))


def address_state(address: Column) -> Column:
    """First space-separated word of the trimmed third part; NULL if missing."""
    third = F.trim(F.get(F.split(address, ","), 2))
    return F.get(F.split(third, " "), 0)


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price in exact decimal arithmetic."""
    return quantity * price
