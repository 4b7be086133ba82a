"""Evaluation-step grids and integer step arithmetic.

A range evaluation runs at steps ``g_k = start + k × step`` for
``k = 0..K`` with ``K = floor((end - start) / step)``.  A sample at ``t``
lies in the trailing window ``[g_k - L, g_k]`` exactly for
``ceil((t - start) / step) <= k <= floor((t - start + L) / step)``, so a
sample's steps can be computed, instead of joining samples to steps with a
theta join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterframe.functions.timeutil import MICROS, to_micros


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive integer.

    The dividend is first made an exact multiple of ``b``, so the quotient is
    exact for any magnitude below 2^53 (microsecond times up to year 2255).
    """
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    return -floor_div(-a, b)


@dataclass(frozen=True)
class StepGrid:
    """Steps ``start + k × step`` for ``k = 0..K`` with a trailing lookback."""

    start_us: int
    end_us: int
    step_s: int
    lookback_s: int = 300

    def __post_init__(self):
        if self.step_s < 1:
            raise ValueError("step must be at least one second")
        if self.lookback_s <= 0:
            raise ValueError("lookback must be positive")

    @classmethod
    def of(cls, start, end, step_s: int, lookback_s: int = 300) -> "StepGrid":
        return cls(to_micros(start), to_micros(end), int(step_s), int(lookback_s))

    @property
    def step_us(self) -> int:
        return self.step_s * MICROS

    @property
    def lookback_us(self) -> int:
        return self.lookback_s * MICROS

    @property
    def k_max(self) -> int:
        """K, or -1 when the grid is empty (end before start)."""
        if self.end_us < self.start_us:
            return -1
        return (self.end_us - self.start_us) // self.step_us

    @property
    def read_start_us(self) -> int:
        """First sample time any window can hold."""
        return self.start_us - self.lookback_us

    @property
    def read_end_us(self) -> int:
        return self.start_us + max(self.k_max, 0) * self.step_us

    def step_time(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k.cast("long") * F.lit(self.step_us))

    def first_step(self, us: Column) -> Column:
        """Smallest k whose window holds a sample at ``us`` (may exceed K)."""
        return F.greatest(ceil_div(us - F.lit(self.start_us), self.step_us), F.lit(0))

    def last_step(self, us: Column) -> Column:
        """Largest k whose window holds a sample at ``us`` (may be below 0)."""
        return F.least(floor_div(us - F.lit(self.start_us) + F.lit(self.lookback_us), self.step_us), F.lit(self.k_max))

    def all_steps(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.k_max))

