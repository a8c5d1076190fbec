"""Extract classes from free-text labels. A document belongs to every class whose name is a substring of its labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    contains,
    lit,
    octet_length,
    transform,
)

from wordodds.functions import ColumnOrName, as_column


def class_names(classes: Sequence[str]) -> Column:
    """Return the class names as a literal array column."""
    return lit(list(classes))


def class_index(class_name: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return the zero-based index of ``class_name`` in ``classes``."""
    return (array_position(class_names(classes), as_column(class_name)) - 1).cast("int")


def has_class(labels: ColumnOrName, class_name: ColumnOrName) -> Column:
    """Check whether ``labels`` contains ``class_name`` (case-sensitive). Return false for null labels."""
    return coalesce(contains(labels, class_name), lit(False))


def extract_classes(labels: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return a possibly empty array of the distinct classes found in ``labels``."""
    return F.filter(
        class_names(classes), lambda class_name: has_class(labels, class_name)
    )


def multi_hot_encode(labels: ColumnOrName, classes: Sequence[str]) -> Column:
    """Return one indicator per class: 1 if the class appears in ``labels``, otherwise 0."""
    return transform(
        class_names(classes),
        lambda class_name: has_class(labels, class_name).cast("bigint"),
    )


def is_labelled(labels: ColumnOrName) -> Column:
    """Check whether ``labels`` is neither null nor empty. This does not guarantee that it matches a class."""
    return coalesce(octet_length(labels) > 0, lit(False))
