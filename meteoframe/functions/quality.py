"""Rule-based quality flags for readings.

Rules are plain data: a test, the flag it sets and a note.  They are checked
in order and the first one that fires decides the flag; a reading no rule
fires on is ``valid`` with a NULL note.  Comparisons are strict, so a value on
a bound passes.  A NULL measure fires no rule (SQL comparison with NULL is
not true).  Spark orders NaN above every number, so a NaN temperature counts
as too hot while a NaN wind speed is not negative.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
SUSPECT = "suspect"
INVALID = "invalid"


@dataclass(frozen=True)
class QualityRule:
    """One quality rule: when ``test()`` is true the reading gets ``flag``."""

    flag: str
    note: str
    test: Callable[[], Column]


def _outside(column: str, low: float, high: float) -> Callable[[], Column]:
    return lambda: (F.col(column) < low) | (F.col(column) > high)


def _below(column: str, low: float) -> Callable[[], Column]:
    return lambda: F.col(column) < low


# Default rules for Australian readings, in priority order.
DEFAULT_RULES = (
    QualityRule(INVALID, "Temperature out of physical range", _outside("temperature", -50, 60)),
    QualityRule(INVALID, "Humidity out of range", _outside("humidity", 0, 100)),
    QualityRule(INVALID, "Negative wind speed", _below("wind_speed", 0)),
    QualityRule(SUSPECT, "Temperature suspect for Australian conditions", _outside("temperature", -20, 50)),
)


def _first_rule(rules, value_of: Callable[[QualityRule], Column], otherwise: Column) -> Column:
    expr = None
    for rule in rules:
        expr = F.when(rule.test(), value_of(rule)) if expr is None else expr.when(rule.test(), value_of(rule))
    return otherwise if expr is None else expr.otherwise(otherwise)


def quality_flag(rules=DEFAULT_RULES) -> Column:
    """``invalid``/``suspect`` from the first rule that fires, else ``valid``."""
    return _first_rule(rules, lambda r: F.lit(r.flag), F.lit(VALID))


def quality_notes(rules=DEFAULT_RULES) -> Column:
    """Note of the first rule that fires; NULL for valid readings."""
    return _first_rule(rules, lambda r: F.lit(r.note), F.lit(None).cast("string"))
