"""Nested AND conditions in which any node may be negated, as in the CRM's lead search.

Unlike in SQL, a predicate on a null or unparseable value is false, so its negation is true.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import as_utc, parse_time


@dataclass(frozen=True)
class Condition(ABC):
    negate: bool = field(default=False, kw_only=True)

    def holds(self) -> Column:
        return ~self._test() if self.negate else self._test()

    @abstractmethod
    def _test(self) -> Column:
        """Return the predicate before negation. It must never evaluate to null."""


@dataclass(frozen=True)
class Equals(Condition):
    column: str
    value: str | int | bool

    def _test(self) -> Column:
        return F.col(self.column).eqNullSafe(self.value)


@dataclass(frozen=True)
class TimeRange(Condition):
    """Matches rows whose timestamp string is parseable and within the optional bounds."""

    column: str
    on_or_after: datetime | None = None
    before: datetime | None = None

    def _test(self) -> Column:
        timestamp = parse_time(self.column)
        bounds = ((operator.ge, self.on_or_after), (operator.lt, self.before))
        predicates = [
            compare(timestamp, as_utc(bound)) for compare, bound in bounds if bound
        ]
        return (
            F.coalesce(reduce(operator.and_, predicates), F.lit(False))
            if predicates
            else timestamp.isNotNull()
        )


@dataclass(frozen=True)
class AllOf(Condition):
    conditions: Sequence[Condition]

    def _test(self) -> Column:
        return reduce(
            operator.and_,
            (condition.holds() for condition in self.conditions),
            F.lit(True),
        )


def filter_by_conditions(df: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    return df.filter(AllOf(conditions).holds())
