"""Probability calibration metrics and temperature scaling."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, expr, get, size, sort_array

from wordodds.functions.arrays import elementwise, lit_array
from wordodds.functions.labels import class_index, extract_classes
from wordodds.functions.scores import SCORE_DECIMALS, log_sum_exp
from wordodds.operators.evaluation import mark_correct
from wordodds.operators.model import Model
from wordodds.operators.scoring import score
from wordodds.storage.scratch import materialize

# Relative convergence tolerance for the fitted temperature.
TEMPERATURE_TOLERANCE = 1e-10
# Number of candidate temperatures evaluated per pass over the documents.
PROBES_PER_PASS = 9


def calibration_bins(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute accuracy and ``mean_confidence`` per ``bin`` of confidence (the predicted class's probability)."""
    confidence = F.round(exp(col("score") - log_sum_exp("scores")), SCORE_DECIMALS)
    return (
        mark_correct(predictions)
        .withColumn("confidence", confidence)
        .groupBy(expr(f"int(least(floor({n_bins} * confidence), {n_bins - 1})) AS bin"))
        .agg(
            expr("count(*) AS total"),
            expr("count_if(is_correct) AS correct"),
            expr("count_if(is_correct) / count(*) AS accuracy"),
            expr("avg(confidence) AS mean_confidence"),
        )
    )


class _LogLoss:
    """Mean log loss of scored documents as a convex function of ``scale``, the inverse temperature.

    Each document is stored as ``deficit`` (the top score minus the gold class's score) and ``gaps`` (the other scores
    minus the top score). Exponents are therefore never positive, which avoids overflow without clipping the loss.
    """

    def __init__(self, scored_df: DataFrame, n_classes: int):
        self._rivals = range(n_classes - 1)
        self.documents = materialize(
            scored_df.withColumn("descending", sort_array("scores", asc=False)).select(
                expr("descending[0] - scores[gold] AS deficit"),
                elementwise("descending[{i} + 1] - descending[0]", n_classes - 1)
                .cast("array<double>")
                .alias("gaps"),
            )
        )

    def _moment(self, scale: str, power: int) -> str:
        terms = (
            " * ".join([f"exp({scale} * gaps[{i}])", *[f"gaps[{i}]"] * power])
            for i in self._rivals
        )
        return f"({' + '.join(['0D', *terms])})"

    def at(self, scale: float) -> str:
        """Return the SQL aggregate expression for the loss at ``scale``."""
        return f"avg({scale!r}D * deficit + log1p({self._moment(f'{scale!r}D', 0)}))"

    def derivatives(self, scales: Sequence[float]) -> list[Row]:
        """The ``slope`` and ``curvature`` at each ``scale``, in ascending order. No rows without documents."""
        odds, moment1, moment2 = (self._moment("scale", power) for power in range(3))
        return sorted(
            self.documents.withColumn("scale", explode(lit_array(scales)))
            .selectExpr(
                "scale",
                "deficit",
                f"{moment1} / (1 + {odds}) AS mean",
                f"{moment2} / (1 + {odds}) AS square",
            )
            .groupBy("scale")
            .agg(
                expr("avg(deficit + mean) AS slope"),
                expr("avg(square - mean * mean) AS curvature"),
            )
            .collect()
        )


def _optimize_scale(loss: _LogLoss, low: float, high: float) -> float:
    """Find the largest scale in ``[low, high]`` that minimizes the loss.

    Each pass narrows the bounds with a grid search and takes one Newton step, converging in a few passes.
    """
    estimate = math.sqrt(low * high)
    while high - low > TEMPERATURE_TOLERANCE * low:
        candidates = loss.derivatives(
            [estimate, *np.geomspace(low, high, PROBES_PER_PASS - 1)]
        )
        upper_index = next(
            (i for i, candidate in enumerate(candidates) if candidate.slope > 0), None
        )
        if upper_index is None:
            return high
        if upper_index == 0:
            return low
        low = candidates[upper_index - 1].scale
        high = candidates[upper_index].scale
        best = min(
            candidates[upper_index - 1 : upper_index + 1],
            key=lambda candidate: abs(candidate.slope),
        )
        newton_step = best.slope / best.curvature if best.curvature > 0 else math.inf
        estimate = best.scale - newton_step
        if not low <= estimate <= high:
            estimate = math.sqrt(low * high)
        elif (newton_step / estimate) ** 2 <= TEMPERATURE_TOLERANCE:
            break
    return estimate


def fit_temperature(
    documents: DataFrame, model: Model, min_temp: float = 1.0, max_temp: float = 1000.0
) -> DataFrame:
    """Fit the ``temperature`` (score divisor) that minimizes log loss, and report the loss before and after scaling.

    Only documents with at least one token and exactly one class are used; ``n_docs`` is their count.
    """
    gold_classes = extract_classes("labels", model.classes)
    single_label_docs = documents.filter(size(gold_classes) == 1).select(
        "doc_id",
        class_index(get(gold_classes, 0), model.classes).alias("gold"),
        "tokens",
    )
    loss = _LogLoss(score(single_label_docs, model), len(model.classes))
    scale = _optimize_scale(loss, 1 / max_temp, 1 / min_temp)
    return loss.documents.selectExpr(
        "count(*) AS n_docs",
        f"if(count(*) > 0, {1 / scale!r}D, NULL) AS temperature",
        f"{loss.at(1.0)} AS loss_before",
        f"{loss.at(scale)} AS loss_after",
    )
