"""Small helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def fill_null(value: ColumnOrName, default: Any = 0.0) -> Column:
    """Replace nulls with a literal default."""
    return F.coalesce(value, F.lit(default))


def case_when(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    first_rule, *remaining_rules = rules
    case_expr = F.when(*first_rule)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(otherwise)


def case_when_sql(rules: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build ``case_when`` as a Spark SQL string, for rule sets too large to chain through the Column API."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in rules.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def once(value: Column) -> Column:
    """Wrap an expensive expression so that ``withColumn`` evaluates it only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, but stops
    at a generator. Exploding a single-element array adds that barrier without changing the rows.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def weighted_sum(array_name: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of an array column and constant weights, unrolled to allow Spark codegen."""
    terms = [
        f"`{array_name}`[{index}] * {float(weight)!r}D"
        for index, weight in enumerate(weights)
    ]
    return F.expr(" + ".join(terms))
