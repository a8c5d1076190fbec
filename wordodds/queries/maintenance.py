"""Jobs that incrementally update a stored model, corpus or predictions table from the feed.

Rerunning a job with the same ``output`` applies only new feed records and label changes, and returns the same rows
as a full rebuild from the updated tables. A different training corpus is rejected and requires a new ``output``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wordodds.functions.times import epoch_micros
from wordodds.operators.feed import deduplicate_stories
from wordodds.operators.model import compare_counts
from wordodds.plans.maintenance import (
    StoredCorpus,
    StoredPredictions,
    add_documents,
    add_documents_deduplicated,
    apply_label_corrections,
    get_uncorrected_model,
)
from wordodds.queries import sql
from wordodds.queries.inputs import Inputs, output_folder
from wordodds.sources.models import ModelStore
from wordodds.storage.batches import content_digest

FIRST_BATCH = "training corpus"

_WITH_LABELLED_STORIES = sql.model(
    "updated",
    training="""
        SELECT 0 AS member, labels, tokens FROM train
        UNION ALL SELECT 0, labels, tokens FROM stories WHERE labels <> ''""",
)
_CURRENT_LABELS = """relabelled AS (
    SELECT doc_id, change_id, labels AS old_labels, if(change_id IS NULL, labels, label_text) AS new_labels, tokens
    FROM stories LEFT JOIN label_changes USING (doc_id)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def _split_stories_by_time(inputs: Inputs) -> dict[str, DataFrame]:
    """Split the labelled stories into two batches at the midpoint of the feed's time range."""
    received_micros = epoch_micros("received_at")
    [midpoint] = (
        inputs.table("feed_docs")
        .agg((F.min(received_micros) + F.max(received_micros)) / 2)
        .first()
    )
    is_before_midpoint = received_micros < lit(midpoint)
    feed_version = inputs.version("feed_docs")
    return {
        f"earlier part of {feed_version}": inputs.labelled_stories(is_before_midpoint),
        f"later part of {feed_version}": inputs.labelled_stories(~is_before_midpoint),
    }


def update_model_with_new_documents(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the model, add the feed's labelled stories to it in batches, and return the counts before and after."""
    inputs = Inputs(spark, sf_dir)
    store = ModelStore(spark, f"{output_folder(spark, output)}/model")
    add_documents(store, FIRST_BATCH, inputs.corpus("train_lines"))
    for batch_id, stories in _split_stories_by_time(inputs).items():
        add_documents_deduplicated(store, batch_id, stories)
    updated_model = store.load()
    counts = compare_counts(store.load(FIRST_BATCH), updated_model).withColumnRenamed(
        "n_after", "n"
    )
    return updated_model.with_statistics(counts.filter("n > 0"))


UPDATED_MODEL_SQL = f"""
WITH {sql.TRAINED}, {sql.STORIES}, {_WITH_LABELLED_STORIES}
SELECT class, token, coalesce(model_counts.n, 0) AS n_before, updated_counts.n,
    class_docs, class_tokens, n_docs, vocab_size
FROM updated_counts JOIN updated USING (class) LEFT JOIN model_counts USING (class, token)"""


def rescore_after_model_update(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the test predictions, update the model with the labelled stories, then rescore and flag changes."""
    inputs = Inputs(spark, sf_dir)
    output = output_folder(spark, output)
    store = ModelStore(spark, f"{output}/model")
    test_df = inputs.corpus("test_lines")
    previous, current = (
        StoredPredictions(spark, f"{output}/{name}")
        for name in ("old_predictions", "predictions")
    )
    add_documents(store, FIRST_BATCH, inputs.corpus("train_lines"))
    previous.refresh(test_df, store, as_of=FIRST_BATCH)
    add_documents_deduplicated(
        store, inputs.version("feed_docs"), inputs.labelled_stories()
    )
    current.refresh(test_df, store)
    return current.compared_with(previous).join(test_df, "doc_id", "left_semi")


REFRESHED_PREDICTIONS_SQL = f"""
WITH {sql.CLASSIFIED}, {sql.STORIES}, {_WITH_LABELLED_STORIES}, {sql.scores("rescored", of="updated")}
SELECT doc_id, predictions.prediction AS old_prediction, class AS prediction, rescored.score,
    predictions.prediction <> class AS changed
FROM predictions JOIN rescored USING (doc_id) WHERE place = 1"""


def merge_label_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Store the feed's stories, merge the editors' label changes, and return the current labels."""
    inputs = Inputs(spark, sf_dir)
    corpus = StoredCorpus(spark, f"{output_folder(spark, output)}/corpus")
    corpus.add(
        inputs.version("feed_docs"), deduplicate_stories(inputs.table("feed_docs"))
    )
    corpus.merge_changes(inputs.version("label_changes"), inputs.table("label_changes"))
    return corpus.labels().select("doc_id", "change_id", "labels", "classes_changed")


CURRENT_LABELS_SQL = f"""
WITH {sql.CLASSES}, {sql.STORIES}, {_CURRENT_LABELS}
SELECT doc_id, change_id, new_labels AS labels,
    bool_or(contains(coalesce(old_labels, ''), class) <> contains(coalesce(new_labels, ''), class)) AS classes_changed
FROM relabelled, classes GROUP BY ALL"""


def correct_model_for_label_changes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the feed's original labels, apply the editors' corrections, and return the counts that changed."""
    inputs = Inputs(spark, sf_dir)
    output = output_folder(spark, output)
    store = ModelStore(spark, f"{output}/model")
    corpus = StoredCorpus(spark, f"{output}/corpus")
    corpus.add(
        inputs.version("feed_docs"), deduplicate_stories(inputs.table("feed_docs"))
    )
    # Update from the stored corpus, since an interrupted run may have stored stories without adding them to the model.
    batch_id = f"stories {content_digest(corpus.as_sent().select('doc_id'))}"
    add_documents_deduplicated(store, batch_id, corpus.as_sent())
    apply_label_corrections(
        store,
        corpus,
        f"{inputs.version('label_changes')} to {batch_id}",
        inputs.table("label_changes"),
    )
    return compare_counts(get_uncorrected_model(store, corpus), store.load()).filter(
        "n_before <> n_after"
    )


CORRECTED_COUNTS_SQL = f"""
WITH {sql.CLASSES}, {sql.STORIES}, {_CURRENT_LABELS},
{sql.model("sent", training="SELECT 0 AS member, old_labels AS labels, tokens FROM relabelled")},
{sql.model("edited", training="SELECT 0 AS member, new_labels AS labels, tokens FROM relabelled")}
SELECT class, token, coalesce(sent_counts.n, 0) AS n_before, coalesce(edited_counts.n, 0) AS n_after
FROM sent_counts FULL JOIN edited_counts USING (class, token) WHERE sent_counts.n IS DISTINCT FROM edited_counts.n"""
