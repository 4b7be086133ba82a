"""Counter-rate reports over any samples frame.

These take a frame of counter samples keyed by arbitrary series columns, so
the same plan serves stored series (keyed by ``series_id``) and series built
on the fly from other tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.operators.counters import window_increase
from meterframe.operators.steps import StepGrid


def summed_rate(samples: DataFrame, grid: StepGrid, series_keys: Sequence[str], by: Sequence[str],
                function: str = "rate") -> DataFrame:
    """``sum(rate(m[L])) by (by)`` over a samples frame.

    Per series (``series_keys``) the rate — or increase, with
    ``function='increase'`` — at every step of ``grid``, then summed per
    ``by`` columns and step.  Returns ``by``, ``time`` and ``value``.
    """
    if function not in ("rate", "increase"):
        raise ValueError("function must be 'rate' or 'increase'")
    per_series = window_increase(samples, grid, keys=list(series_keys), rate=function == "rate")
    return per_series.groupBy(*by, "time").agg(F.sum("value").alias("value"))
