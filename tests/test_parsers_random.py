"""The text parsers agree with a plain-Python reading on generated junk."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tierline.functions.sales_columns import parse_decimal, parse_integer, parse_order_ts

ALPHABET = list("0123456789") + ["+", "-", ".", " ", " ", "\t", "e", "a", "３", ",", "$", "/", ":"]


def _strip_spaces(t: str) -> str:
    return t.strip(" ")


def expected_integer(t):
    if t is None:
        return None
    s = _strip_spaces(t)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def expected_decimal(t):
    if t is None:
        return None
    s = _strip_spaces(t)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 10 else None


def expected_ts(t):
    if t is None:
        return None
    for pattern, fmt in [
        (r"[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}", "%m/%d/%y %H:%M"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    ]:
        if re.fullmatch(pattern, t):
            try:
                parsed = dt.datetime.strptime(t, fmt)
            except ValueError:
                continue
            if fmt.startswith("%m"):
                parsed = parsed.replace(year=2000 + int(t[6:8]))
            return parsed
    return None


def _random_numbers(rng: random.Random, n: int) -> list[str | None]:
    out = []
    for _ in range(n):
        if rng.random() < 0.05:
            out.append(None)
        elif rng.random() < 0.5:
            out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 8))))
        else:
            body = str(rng.randrange(0, 10**rng.randrange(1, 12)))
            if rng.random() < 0.5:
                body += "." + str(rng.randrange(0, 1000))
            out.append(rng.choice(["", " ", "+", "-", "  "]) + body + rng.choice(["", " ", "\t"]))
    return out


def _random_dates(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        y, m, d, h, mi, s = (rng.randrange(0, 100), rng.randrange(0, 14), rng.randrange(0, 33),
                             rng.randrange(0, 26), rng.randrange(0, 61), rng.randrange(0, 61))
        kind = rng.randrange(4)
        if kind == 0:
            out.append(f"{m:02d}/{d:02d}/{y:02d} {h:02d}:{mi:02d}")
        elif kind == 1:
            out.append(f"{2000 + y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
        elif kind == 2:
            out.append(f"{m}/{d}/{y} {h}:{mi}")
        else:
            out.append(f"{m:02d}/{d:02d}/{2000 + y} {h:02d}:{mi:02d}")
    return out


def test_number_parsers_match_python(spark):
    rng = random.Random(11)
    texts = _random_numbers(rng, 2000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_integer(F.col("t")).alias("i"), parse_decimal(F.col("t")).alias("d")).collect()
    for r in got:
        assert r.i == expected_integer(r.t), r.t
        assert r.d == expected_decimal(r.t), r.t


def test_date_parser_matches_python(spark):
    rng = random.Random(12)
    texts = _random_dates(rng, 2000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.date_format(parse_order_ts(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("v")).collect()
    for r in got:
        want = expected_ts(r.t)
        assert r.v == (want.strftime("%Y-%m-%d %H:%M:%S") if want else None), r.t
