"""Ranking functions and metrics for arrays of log scores, one per class in byte order of the class names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    exp,
    format_string,
    get,
    log,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wordodds.functions import ColumnOrName
from wordodds.functions.arrays import array_sum

# Round scores before comparing them, so that floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 6
MARGIN_DECIMALS = 4


def _sort_keys(scores: ColumnOrName) -> Column:
    return transform(
        scores,
        lambda score, i: struct(
            F.round(score, SCORE_DECIMALS), (-i).alias("precedence")
        ),
    )


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score. Ties resolve to the lowest index, and nulls rank last."""
    return -array_max(_sort_keys(scores))["precedence"]


def argsort_desc(scores: ColumnOrName) -> Column:
    """Return the indices sorted by descending score, using the same ordering as `argmax`."""
    return transform(
        sort_array(_sort_keys(scores), asc=False), lambda key: -key["precedence"]
    )


def score_margin(score: Column, scores_desc: Column) -> Column:
    """Return ``score`` minus the highest other score in ``scores_desc`` (all scores, descending), or null if none."""
    return score - when(score == scores_desc[0], get(scores_desc, 1)).otherwise(
        scores_desc[0]
    )


def _full_like(fill_value: Column, array_col: ColumnOrName) -> Column:
    # array_repeat evaluates the value once, whereas a lambda would re-evaluate it for every element.
    return array_repeat(fill_value, size(array_col))


def _relative_odds(scores: ColumnOrName) -> Column:
    return zip_with(
        scores,
        _full_like(array_max(scores), scores),
        lambda x, max_score: exp(x - max_score),
    )


def softmax(scores: ColumnOrName) -> Column:
    """Convert log scores to probabilities that sum to 1, subtracting the maximum first to avoid underflow."""
    odds = _relative_odds(scores)
    return zip_with(
        odds, _full_like(array_sum(odds), scores), lambda x, total: x / total
    )


def log_sum_exp(scores: ColumnOrName) -> Column:
    """Compute ``ln(sum(exp(score)))`` without underflow."""
    return array_max(scores) + log(array_sum(_relative_odds(scores)))


def accuracy_report(correct: ColumnOrName, total: ColumnOrName) -> Column:
    """A line such as ``Percent correct: 3/6 = 50.0%``, or null if the total is 0."""
    percent = try_divide(correct, total) * 100
    # A cast would use scientific notation for small values. Use a wide fixed-point format and trim its zero padding.
    percent_str = regexp_replace(
        format_string("%.40f", percent), r"[.,](\d+?)0*$", ".$1"
    )
    return when(
        percent.isNotNull(),
        format_string("Percent correct: %s/%s = %s%%", correct, total, percent_str),
    )
