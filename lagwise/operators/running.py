"""Running aggregates over an ordered group, for :meth:`lagwise.operators.groups.Groups.scan`.

Large groups are scanned in segments, so each aggregate defines three methods: ``over`` evaluates it
over a window, ``summary`` aggregates a whole segment, and ``merge`` combines a row's segment-local
result with the value carried in from the other segments.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, first, last, lit, max_by, min_by, when


class RunningAggregate(ABC):
    def __init__(self, value: Column):
        self.value = value

    @abstractmethod
    def over(
        self, value: Column, window: WindowSpec, order: Sequence[str]
    ) -> Column: ...

    @abstractmethod
    def summary(self, position: Column) -> Column: ...

    @abstractmethod
    def merge(self, local_result: Column, carry_in: Column) -> Column: ...


class SumBefore(RunningAggregate):
    """The sum over all preceding rows; 0 if there are none."""

    def over(self, value, window, order):
        return coalesce(
            F.sum(value).over(_preceding_rows(window.orderBy(*order))), lit(0)
        )

    def summary(self, position):
        return F.sum(self.value)

    def merge(self, local_result, carry_in):
        return local_result + carry_in


class LastBefore(RunningAggregate):
    """The last non-null value in the preceding rows."""

    def over(self, value, window, order):
        return last(value, ignorenulls=True).over(
            _preceding_rows(window.orderBy(*order))
        )

    def summary(self, position):
        return max_by(self.value, when(self.value.isNotNull(), position))

    def merge(self, local_result, carry_in):
        return coalesce(local_result, carry_in)


class FirstAfter(RunningAggregate):
    """The first non-null value in the following rows."""

    def over(self, value, window, order):
        # Spark recomputes an unbounded-following frame for every row, so use a preceding frame in descending order.
        return last(value, ignorenulls=True).over(
            _preceding_rows(window.orderBy(*map(desc, order)))
        )

    def summary(self, position):
        return min_by(self.value, when(self.value.isNotNull(), position))

    def merge(self, local_result, carry_in):
        return coalesce(local_result, carry_in)


class FirstBefore(RunningAggregate):
    """The first non-null value in the preceding rows."""

    def over(self, value, window, order):
        return first(value, ignorenulls=True).over(
            _preceding_rows(window.orderBy(*order))
        )

    def summary(self, position):
        return min_by(self.value, when(self.value.isNotNull(), position))

    def merge(self, local_result, carry_in):
        return coalesce(carry_in, local_result)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
