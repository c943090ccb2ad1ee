"""The model scorecard and exact quantiles against plain Python."""

from __future__ import annotations
from statistics import median

import pytest

from quarry.functions.ranking import quantiles_within


def test_exact_quantiles(spark):
    rows = [("a", float(i * i % 101)) for i in range(3000)] + [("b", 7.0), ("c", None), (None, 1.0), (None, 2.0)]
    found = {r.k: (r.low, r.mid) for r in quantiles_within(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.1, 0.5], ["low", "mid"]).collect()}
    values = sorted(v for k, v in rows if k == "a")
    assert found.pop("a") == pytest.approx((values[299] * 0.1 + values[300] * 0.9, median(values)))
    assert found == {"b": (7.0, 7.0), None: (pytest.approx(1.1), 1.5)}
