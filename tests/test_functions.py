"""Column functions against plain-Python versions of the same formulas."""

from __future__ import annotations

import math
import random
from quakelake.functions.parse import normalise_code, normalise_label, text_shape, to_instant


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def _tile(lat, lon, zoom):
    n = 2**zoom
    x = math.floor((lon + 180) / 360 * n)
    r = math.radians(lat)
    y = math.floor((1 - math.log(math.tan(r) + 1 / math.cos(r)) / math.pi) / 2 * n)
    return min(max(x, 0), n - 1), min(max(y, 0), n - 1)


def test_text_shapes_and_codes(spark):
    texts = ["25/12/2001", "2001-01-01T00:00:00Z", " 1/2/99 ", "٣٤/été", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_shape("t")).collect()]
    assert got == ["99/99/9999", "9999-99-99a99:99:99a", " 9/9/99 ", "99/aaa", None]
    codes = spark.createDataFrame([("\txqm ",), (" Reviewed\n",), (None,)], "c string")
    assert [r[0] for r in codes.select(normalise_code("c")).collect()] == ["XQM", "REVIEWED", None]
    assert [r[0] for r in codes.select(normalise_label("c")).collect()] == ["xqm", "reviewed", None]


def test_instants_need_utc_iso_text(spark):
    texts = ["2024-03-05T12:34:56.789Z", "2024-03-05T12:34:56+00:00", "2024-03-05T12:34:56.123456789Z",
             "2024/03/05 12:34:56", "2024-03-05T12:34:56+01:00", "2024-02-30T00:00:00Z", "2024-03-05 12:34:56Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] is not None for r in df.select(to_instant("t")).collect()]
    assert got == [True, True, True, False, False, False, False]
