"""Training and scoring multiple models in a single pass over the text.

Tokenization and token lookups cost far more than the arithmetic. When a job needs many models, their counts are
therefore concatenated in one count table and their scores in one array.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    get,
    lit,
    when,
)

from wordodds.functions import ColumnOrName, as_column
from wordodds.functions.arrays import lit_array
from wordodds.functions.labels import multi_hot_encode
from wordodds.operators.counting import count_tokens, materialize_counts
from wordodds.operators.lookup import LookupTable
from wordodds.operators.model import ModelStatistics
from wordodds.operators.scoring import predict, word_count_scorer


@dataclass(frozen=True)
class MemberSpec:
    """The classes, training filter and label column of one model in a family."""

    classes: Sequence[str]
    learns_from: Column
    labels: ColumnOrName = "labels"


@dataclass(frozen=True)
class ModelFamily:
    """Models whose per-class counts are concatenated in a shared table's ``counts`` array."""

    table: LookupTable
    members: Sequence[ModelStatistics]

    @property
    def usable(self) -> list[int]:
        """The indices of the members that can be used for scoring."""
        return [index for index, member in enumerate(self.members) if member.is_usable]

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents with all members. Members with an empty vocabulary produce placeholder scores."""
        members = [
            replace(member, vocab_size=max(member.vocab_size, 1))
            for member in self.members
        ]
        return word_count_scorer(self.table, members).score(documents)

    def predict(self, scored: DataFrame, member_index: Column) -> DataFrame:
        """Add the ``prediction`` and ``score`` of the member at ``member_index``, or nulls if the index is null."""
        member_classes = get(
            lit([list(statistics.classes) for statistics in self.members]), member_index
        )
        offsets = list(
            accumulate(
                (len(statistics.classes) for statistics in self.members), initial=1
            )
        )
        member_scores = F.slice(
            "scores",
            get(lit_array(offsets), member_index).cast("int"),
            array_size(member_classes),
        )
        with_member_scores = scored.withColumns(
            {"all_scores": col("scores"), "scores": member_scores}
        )
        return (
            predict(with_member_scores, member_classes)
            .drop("scores")
            .withColumnRenamed("all_scores", "scores")
        )

    def predict_each(
        self, scored: DataFrame, member_indices: Sequence[int] | None = None
    ) -> DataFrame:
        """Return one prediction row per scored document and ``member``. Defaults to all usable members."""
        indices = lit_array(
            self.usable if member_indices is None else member_indices
        ).cast("array<int>")
        return self.predict(
            scored.withColumn("member", explode(indices)), col("member")
        )


def train_family(documents: DataFrame, specs: Sequence[MemberSpec]) -> ModelFamily:
    """Train one model per spec in a single pass. Each gets its counts and vocabulary size from its own training set."""
    class_lists = [sorted(spec.classes) for spec in specs]
    # Group layout: one group per member's full training set, followed by each member's classes.
    weights = concat(
        array(*(when(spec.learns_from, 1).otherwise(0) for spec in specs)),
        *(
            multi_hot_encode(when(spec.learns_from, as_column(spec.labels)), classes)
            for spec, classes in zip(specs, class_lists)
        ),
    )
    offsets = list(accumulate(map(len, class_lists), initial=len(specs)))
    counts = materialize_counts(
        count_tokens(documents, weights, offsets[-1]),
        offsets[-1],
        n_vocabularies=len(specs),
    )
    members = [
        ModelStatistics(
            classes,
            counts.group_docs[offsets[index] : offsets[index + 1]],
            counts.group_tokens[offsets[index] : offsets[index + 1]],
            n_docs=counts.group_docs[index],
            vocab_size=counts.group_vocab[index],
        )
        for index, classes in enumerate(class_lists)
    ]
    width = offsets[-1] - len(specs)
    class_counts = F.slice("counts", len(specs) + 1, width).alias("counts")
    return ModelFamily(counts.table.select(class_counts, width=width), members)
