"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles. A document that
contains a window contains all of its shingles. With shingles ordered by ascending corpus frequency, the prefix filter
therefore only needs to join on the first shingle of each window, the *anchor*. A match determines the window's start
position; if the window lies within the document's bounds, the candidate is verified by comparing the actual words.

The corpus is scanned twice: once to count shingles and once to match them. In both passes, a bounded-size Bloom filter
drops shingles that are not in the benchmark, so only candidate matches and one row per document are shuffled, even if
the benchmark tables are too large to broadcast. The counts identify hot anchors, whose matches are salted.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from wordodds.llm.support.joins import skew_aware_join, store
from wordodds.llm.support.sieve import with_bloom_filter_match
from wordodds.storage import scratch

# The most common range comes first, because the ranges are tried in order for every character of the corpus.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MIN_HIT_PERCENT = 5
# Target number of matches per salt bucket when verifying a single anchor.
MATCHES_PER_SHARE = 200_000


def split_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters.

    Only A-Z are lowercased. Null text yields an empty array.
    """
    text = coalesce(text.cast("string"), lit(""))
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _shingle_hash(width: Column) -> Column:
    """Hash the ``width`` words starting at ``position``. Collisions are safe because candidates are verified later."""
    words = (
        when(width > offset, get("words", col("position") + offset))
        for offset in range(SHINGLE_WORDS)
    )
    return xxhash64(width, *words).alias("shingle")


def _shingle_width() -> Column:
    """Return the shingle width, capped at the window length."""
    return least("length", lit(SHINGLE_WORDS))


def _text_hash(text: Column) -> Column:
    return xxhash64(text.cast("string"))


def _build_item_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per shingle of each distinct item, with the ``window`` starting at its ``position``, if any."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    items = items.withColumns(
        {"text_hash": _text_hash(col("text")), "words": split_words(col("text"))}
    )
    items = items.withColumn("length", least(size("words"), lit(window_words))).filter(
        "length > 0"
    )
    positions = items.withColumn(
        "position", explode(sequence(lit(0), size("words") - _shingle_width()))
    )
    starts_window = col("position") + col("length") <= size("words")
    window = when(
        starts_window, array_join(F.slice("words", col("position") + 1, "length"), " ")
    ).alias("window")
    return positions.select(
        "item_id",
        "text_hash",
        "position",
        "length",
        window,
        _shingle_hash(_shingle_width()),
    )


def _is_end_sentinel() -> Column:
    return col("position") == col("n_words")


def _build_document_shingles(
    docs: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per word position and shingle width, with the surrounding words that a window could cover.

    An end-of-document sentinel position ensures that documents without matches are still reported. The sentinel's
    shingle is a per-document hash, so it does not become a hot key.
    """
    tokenized = docs.select(
        "doc_id",
        _text_hash(col("text")).alias("text_hash"),
        split_words(col("text")).alias("words"),
    )
    positions = tokenized.withColumn(
        "position", explode_outer(sequence(lit(0), size("words")))
    )
    positions = positions.withColumn(
        "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    )
    shingle = when(_is_end_sentinel(), xxhash64("doc_id", "text_hash")).otherwise(
        _shingle_hash(col("width"))
    )
    context_start = greatest(col("position") - (window_words - 1), lit(0))
    return positions.withColumn("n_words", size("words").cast("bigint")).select(
        "doc_id",
        "text_hash",
        "n_words",
        "position",
        shingle.alias("shingle"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )


def _select_anchor_shingles(
    item_shingles: DataFrame, document_shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return each item's windows with their rarest ``shingle``, its ``offset`` and its corpus frequency ``n_rows``.

    Windows containing a shingle that is absent from the corpus cannot match and are dropped.
    """
    benchmark_keys = store(item_shingles.select("shingle").distinct())
    filtered = with_bloom_filter_match(
        document_shingles.select("shingle"), benchmark_keys, "shingle", "is_wanted"
    ).filter("is_wanted")
    counts = (
        filtered.groupBy("shingle")
        .count()
        .join(benchmark_keys.join_side, "shingle", "left_semi")
    )
    with_counts = item_shingles.join(store(counts).join_side, "shingle", "left").fillna(
        0, "count"
    )
    by_position = Window.partitionBy("item_id", "text_hash").orderBy("position")
    window_frame = by_position.rowsBetween(
        Window.currentRow, max(window_words - SHINGLE_WORDS, 0)
    )
    windows = with_counts.withColumn(
        "rarest", F.min(struct("count", "shingle", "position")).over(window_frame)
    )
    anchor_exprs = [
        "rarest.shingle",
        "rarest.position - position AS offset",
        "rarest.count AS n_rows",
    ]
    candidate_windows = windows.filter("window IS NOT NULL AND rarest.count > 0")
    return candidate_windows.selectExpr(
        "item_id", "window", "length", *anchor_exprs
    ).distinct()


def _find_candidate_passages(
    document_shingles: DataFrame, anchored_windows: DataFrame
) -> DataFrame:
    """Return the candidate ``passage`` and its ``start`` for each anchor match whose window fits in the document.

    Sentinel rows are kept with a null passage. Fan-out is bounded by the number of distinct (offset, length) pairs,
    regardless of how many windows share an anchor.
    """
    alignments = anchored_windows.groupBy("shingle", "n_rows").agg(
        collect_set(struct("offset", "length")).alias("ways")
    )
    anchors = store(
        alignments.select("shingle", "n_rows", "ways.offset", "ways.length")
    )
    filtered = with_bloom_filter_match(
        document_shingles, anchors, "shingle", "may_anchor"
    )
    filtered = filtered.filter(col("may_anchor") | _is_end_sentinel())
    if anchors.is_small:
        matched = filtered.join(anchors.join_side, "shingle", "left")
    else:
        matched = skew_aware_join(filtered, anchors.rows, "shingle", "doc_id")
    exploded = matched.select(
        *document_shingles.columns,
        "n_rows",
        inline_outer(arrays_zip("offset", "length")),
    )

    start = col("position") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= col("n_words"))
    passage = when(
        in_bounds,
        array_join(F.slice("context", start - col("context_start") + 1, "length"), " "),
    )
    candidates = exploded.filter(in_bounds | _is_end_sentinel()).withColumns(
        {"start": start, "passage": passage}
    )
    return candidates.select(
        "doc_id", "text_hash", "n_words", "shingle", "n_rows", "start", "passage"
    )


def _verify_candidates(candidates: DataFrame, anchored_windows: DataFrame) -> DataFrame:
    """Return the ``span`` and ``item_id`` of each candidate that exactly matches one of its anchor's windows.

    Sentinel rows are kept, with nulls in both columns.
    """
    n_salts = ceil(col("n_rows") / MATCHES_PER_SHARE)
    salt = explode(sequence(lit(0), n_salts - 1)).alias("share")
    windows = store(
        anchored_windows.select(
            "shingle", col("window").alias("passage"), salt, "length", "item_id"
        )
    )
    salted = candidates.withColumn("share", pmod(xxhash64("doc_id", "start"), n_salts))
    joined = salted.join(windows.join_side, ["shingle", "passage", "share"], "left")
    is_match = col("length").isNotNull()
    span = when(is_match, struct("start", (col("start") + col("length")).alias("end")))
    return joined.filter(is_match | col("passage").isNull()).withColumn("span", span)


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        covered = acc["covered"] + end - greatest(acc["end"], span["start"])
        return struct(covered.alias("covered"), end.alias("end"))

    initial = struct(lit(0).alias("covered"), lit(0).alias("end"))
    return aggregate(sorted_spans, initial, merge_span)["covered"].cast("bigint")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Report how much of each document ``(doc_id, text)`` overlaps with a benchmark ``(item_id, text)``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. The result has
    ``doc_id``, ``text_hash``, ``n_words``, the word ``spans`` of all matches, the number of words they cover
    (``n_hit``), the sorted ``item_ids`` as strings, and a ``contaminated`` flag. A document is contaminated if it has
    at least one match and its matches cover at least ``min_hit_percent`` percent of its words.

    The result has one row per distinct ``doc_id`` and text, and a null id is treated like any other id. Null text is
    treated as empty in both inputs. Duplicate items count once. Items with a null id still match but are omitted from
    ``item_ids``. An empty benchmark produces no matches. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_shingles = scratch.materialize(_build_item_shingles(benchmark, window_words))
    widths = sorted(
        width
        for (width,) in item_shingles.select(_shingle_width()).distinct().collect()
    )
    document_shingles = _build_document_shingles(
        docs, widths or [SHINGLE_WORDS], window_words
    )
    anchored_windows = scratch.materialize(
        _select_anchor_shingles(item_shingles, document_shingles, window_words)
    )
    reports = (
        _verify_candidates(
            _find_candidate_passages(document_shingles, anchored_windows),
            anchored_windows,
        )
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            *(
                sort_array(collect_set(name)).alias(f"{name}s")
                for name in ("span", "item_id")
            )
        )
        .withColumn("n_hit", _count_covered_words(col("spans")))
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return reports.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns and any duplicate clean rows."""
    reports = find_contamination(docs, benchmark, window_words, min_hit_percent)
    contaminated = store(
        reports.filter("contaminated").select("doc_id", "text_hash")
    ).join_side
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        _text_hash(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")
