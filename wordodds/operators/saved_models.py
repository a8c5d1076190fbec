"""Load, validate, merge and compare models that earlier runs saved as term counts and counters.

*Saved counts* have ``model_name``, ``class``, ``token`` and ``n``; rows with the same key are summed. *Counters* have
``model_name``, ``counter_name`` and ``amount``, one row per training task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    get,
    lit,
    struct,
    when,
)

from wordodds.functions.arrays import elementwise
from wordodds.functions.labels import class_names, class_index
from wordodds.operators.families import ModelFamily
from wordodds.operators.lookup import (
    lookup_join,
    build_lookup_table,
    materialize_with_metrics,
)
from wordodds.operators.model import Model, ModelStatistics, explode_by_class
from wordodds.operators.validation import member_accuracy
from wordodds.storage.local import create_local_dataframe
from wordodds.storage.scratch import materialize

# Counter names. A class's documents are counted under its own name, and its tokens under its name with the suffix.
DOCUMENTS_COUNTER = "TOTALDOCUMENTS"
VOCABULARY_COUNTER = "UNIQUEWORDS"
TOKENS_COUNTER_SUFFIX = "WORDS"

# Wider aggregates disable whole-stage code generation, so additional models are scored in separate passes.
SCORES_PER_PASS = 96


def _counter_aggregates(classes: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions that compute model statistics from counters. Missing counters default to 0."""

    def sum_counter(counter_name: str) -> Column:
        return coalesce(F.sum(when(name_col == counter_name, amount_col)), zero)

    name_col = col("counter_name")
    amount_col = col("amount")
    zero = lit(0)
    return [
        array(*map(sum_counter, classes)).alias("class_docs"),
        array(
            *(sum_counter(class_name + TOKENS_COUNTER_SUFFIX) for class_name in classes)
        ).alias("class_tokens"),
        sum_counter(DOCUMENTS_COUNTER).alias("n_docs"),
        sum_counter(VOCABULARY_COUNTER).alias("vocab_size"),
    ]


def _statistics_from_totals(totals: Row, classes: Sequence[str]) -> ModelStatistics:
    return ModelStatistics(
        classes,
        totals.class_docs,
        totals.class_tokens,
        totals.n_docs,
        totals.vocab_size,
    )


def statistics_from_counters(
    counters: DataFrame, classes: Sequence[str]
) -> ModelStatistics:
    """Aggregate all the given counters into the statistics of a single model."""
    return _statistics_from_totals(
        counters.agg(*_counter_aggregates(classes)).first(), classes
    )


def statistics_to_counters(statistics: ModelStatistics) -> dict[str, int]:
    """Return a model's statistics keyed by counter name."""
    return {
        DOCUMENTS_COUNTER: statistics.n_docs,
        VOCABULARY_COUNTER: statistics.vocab_size,
        **dict(zip(statistics.classes, statistics.class_docs)),
        **{
            name + TOKENS_COUNTER_SUFFIX: n
            for name, n in zip(statistics.classes, statistics.class_tokens)
        },
    }


def aggregate_saved_counts(counts: DataFrame) -> DataFrame:
    """Sum saved counts by model, class and token, keeping only positive sums."""
    return (
        counts.groupBy("model_name", "class", "token")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
    )


def _sum_by_position(value_sql: str, width: int) -> Column:
    return elementwise(f"sum(if(position = {{i}}, {value_sql}, 0))", width)


def _pivot_counts(
    counts: DataFrame, position: Column, width: int, *extra_aggs: Column
) -> DataFrame:
    """Pivot saved counts into a count table. Totals are summed over classes, as only per-class counts were saved."""
    return (
        counts.filter("n > 0")
        .withColumn("position", position)
        .groupBy("token")
        .agg(
            F.sum("n").alias("total"),
            _sum_by_position("n", width).alias("counts"),
            *extra_aggs,
        )
    )


def model_from_saved(
    counts: DataFrame, counters: DataFrame, classes: Sequence[str]
) -> Model:
    """Build a model from its saved counts and counters. The counters take precedence if the two disagree."""
    statistics = statistics_from_counters(counters, classes)
    statistics.require_usable()
    table = _pivot_counts(counts, class_index("class", classes), len(classes))
    return Model(build_lookup_table(table, "token", len(classes) + 1), statistics)


@dataclass(frozen=True)
class MergedModel(Model):
    """A model whose table also has ``sources``: the number of source models that contain the token, per class."""

    def term_counts(self) -> DataFrame:
        """Return the term counts, each with the number of contributing models in ``n_models``."""
        exploded = explode_by_class(
            self.table.rows, self.classes, n="counts", n_models="sources"
        )
        return exploded.filter("n > 0").select("class", "token", "n", "n_models")


def merge_models(
    counts: DataFrame, counters: DataFrame, classes: Sequence[str]
) -> MergedModel:
    """Merge models trained on separate corpora. Vocabularies overlap, so their size is recomputed instead of summed."""
    width = len(classes)
    sources = _sum_by_position("1", width).alias("sources")
    table, totals = materialize_with_metrics(
        _pivot_counts(
            aggregate_saved_counts(counts),
            class_index("class", classes),
            width,
            sources,
        ),
        "token",
        2 * width + 1,
        class_tokens=elementwise("nvl(sum(counts[{i}]), 0)", width),
    )
    counter_stats = statistics_from_counters(counters, classes)
    return MergedModel(
        table,
        ModelStatistics(
            classes,
            counter_stats.class_docs,
            totals["class_tokens"],
            counter_stats.n_docs,
            table.n_rows,
        ),
    )


def validate_models(
    counts: DataFrame, rejected: DataFrame, counters: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Reconcile the count files with the counters for each model and class, reporting both and ``is_consistent``."""
    width = len(classes)
    actual_totals = (
        counts.withColumn("position", class_index("class", classes))
        .groupBy("model_name", "token")
        .agg(
            _sum_by_position("n", width).alias("counts"),
            _sum_by_position("1", width).alias("lines"),
        )
        .groupBy("model_name")
        .agg(
            elementwise("sum(counts[{i}])", width).alias("counted"),
            elementwise("count_if(lines[{i}] > 1)", width).alias("repeated"),
            expr("count(*) AS distinct_tokens"),
        )
    )
    models = actual_totals.join(
        rejected.groupBy("model_name").count(), "model_name", "full"
    ).join(
        counters.groupBy("model_name").agg(*_counter_aggregates(classes)),
        "model_name",
        "full",
    )
    counts_match = expr("counted_tokens = declared_tokens AND repeated_tokens = 0")
    is_vocab_size_valid = expr(
        "declared_vocab > 0 AND declared_vocab >= distinct_tokens"
    )
    return (
        explode_by_class(
            models,
            classes,
            counted_tokens="counted",
            declared_tokens="class_tokens",
            repeated_tokens="repeated",
        )
        .selectExpr(
            "model_name",
            "class",
            "counted_tokens",
            "declared_tokens",
            "repeated_tokens",
            "count AS rejected_lines",
            "distinct_tokens",
            "vocab_size AS declared_vocab",
        )
        .fillna(0)
        .withColumn("is_consistent", counts_match & is_vocab_size_valid)
    )


def model_drift(
    counts: DataFrame, model_names: DataFrame, baseline: str, classes: Sequence[str]
) -> DataFrame:
    """Compare each model in ``model_names`` with ``baseline`` per class, by vocabulary overlap and ``divergence``.

    ``divergence`` is the Jensen-Shannon divergence in bits. A token found in only one model contributes half of its
    probability, so only shared tokens are joined and the remainder is derived from the totals.
    """
    is_baseline = col("model_name") == baseline
    join_key = concat_ws(" ", "class", "model_name").alias("cell")
    term_counts = materialize(aggregate_saved_counts(counts))
    totals = term_counts.groupBy("model_name", "class").agg(
        count("*").alias("size"), F.sum("n").alias("mass")
    )
    baseline_totals = totals.filter(is_baseline).selectExpr(
        "class", "size AS main_size", "mass AS main_mass"
    )
    totals_lookup = build_lookup_table(
        explode_by_class(
            model_names.select("model_name").filter(~is_baseline).distinct(), classes
        )
        .join(totals, ["model_name", "class"], "left")
        .join(baseline_totals, "class", "left")
        .select(
            join_key, "model_name", "class", "size", "mass", "main_size", "main_mass"
        ),
        "cell",
        width=4,
    )
    baseline_counts = term_counts.filter(is_baseline).selectExpr(
        "class", "token", "n AS main_n"
    )
    paired_counts = (
        term_counts.filter(~is_baseline)
        .join(baseline_counts, ["class", "token"])
        .select(join_key, "n", "main_n")
    )
    overlap_stats = (
        lookup_join(paired_counts, totals_lookup.select("mass", "main_mass", width=2))
        .selectExpr("*", "main_n / main_mass AS p", "n / mass AS q")
        .groupBy("cell")
        .agg(
            expr("count(*) AS shared_tokens"),
            expr("sum(main_n) AS shared_main_mass"),
            expr("sum(n) AS shared_mass"),
            expr("sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))) AS bits"),
        )
    )
    divergence = "(bits + (main_mass - shared_main_mass) / main_mass + (mass - shared_mass) / mass) / 2"
    return (
        totals_lookup.rows.join(overlap_stats, "cell", "left")
        .fillna(0)
        .selectExpr(
            "model_name",
            "class",
            "shared_tokens",
            "main_size - shared_tokens AS only_main",
            "size - shared_tokens AS only_model",
            f"if(mass > 0 AND main_mass > 0, least(greatest({divergence}, 0D), 1D), NULL) AS divergence",
        )
    )


def compare_models(
    counts: DataFrame, counters: DataFrame, documents: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Return each usable model's accuracy and rank (``place``) on ``documents``, scoring a batch of models per pass."""
    width = len(classes)
    totals = counters.groupBy("model_name").agg(*_counter_aggregates(classes)).collect()
    statistics = {
        row.model_name: _statistics_from_totals(row, classes) for row in totals
    }
    usable_names = sorted(
        name for name, model_stats in statistics.items() if model_stats.is_usable
    )

    def evaluate_batch(names: Sequence[str]) -> DataFrame:
        position = class_index("model_name", names) * width + class_index(
            "class", classes
        )
        table = _pivot_counts(
            counts.filter(col("model_name").isin(*names)), position, len(names) * width
        )
        family = ModelFamily(
            build_lookup_table(table, "token", len(names) * width + 1),
            [statistics[name] for name in names],
        )
        results = member_accuracy(family, family.predict_each(family.score(documents)))
        return results.select(
            get(class_names(names), "member"), "correct", "total", "accuracy"
        )

    empty_df = create_local_dataframe(
        counts.sparkSession,
        [],
        "model_name string, correct bigint, total bigint, accuracy double",
    )
    batch_results = map(
        evaluate_batch, batched(usable_names, max(SCORES_PER_PASS // width, 1))
    )
    return (
        reduce(lambda acc, df: acc.union(df), batch_results, empty_df)
        .agg(collect_list(struct("*")).alias("models"))
        .selectExpr("inline(models)", "sort_array(models.correct, false) AS standings")
        .selectExpr(
            *empty_df.columns, "int(array_position(standings, correct)) AS place"
        )
    )
