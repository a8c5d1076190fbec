"""Helpers for fixed-length arrays that hold one count, weight or score per class."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit


def _literal(value: float) -> str:
    return f"({value}L)" if isinstance(value, int) else f"({float(value)!r}D)"


def elementwise(template: str, length: int, **constants: Sequence[float]) -> Column:
    """Build an array by expanding the SQL expression ``template`` once per index.

    ``{i}`` is replaced with the index and ``{name}`` with ``constants[name][i]``. Unlike ``transform``, the result
    supports whole-stage code generation and may contain aggregates, as in
    ``elementwise("sum(counts[{i}])", 4)``.
    """
    elements = (
        template.format(
            i=i, **{name: _literal(values[i]) for name, values in constants.items()}
        )
        for i in range(length)
    )
    return expr(f"array({', '.join(elements)})")


def array_literal(values: Sequence[float]) -> str:
    """Return a SQL array literal. Elements are bigints if all values are integers, otherwise doubles."""
    return f"array({', '.join(map(_literal, values))})"


def lit_array(values: Sequence[float]) -> Column:
    """Return the result of `array_literal` as a Column."""
    return expr(array_literal(values))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
