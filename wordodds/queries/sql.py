"""Common table expressions used to build the jobs' DuckDB queries.

They apply the model's formulas directly, with one row per token occurrence and class, so they share no optimizations
with the Spark code. The ``member`` column identifies the model in queries that use more than one.
"""


def tokens(text_expr: str) -> str:
    """Return a SQL expression that tokenizes ``text_expr``."""
    cleaned = rf"regexp_replace(coalesce({text_expr}, ''), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')"
    return f"regexp_extract_all({cleaned}, '[A-Za-z0-9_]+')"


def _documents(table: str) -> str:
    return f"""
        SELECT doc_id, file_name, split_part(line, chr(9), 1) AS labels,
               {tokens("substr(line, strpos(line, chr(9)) + 1)")} AS tokens
        FROM {table} WHERE contains(line, chr(9))"""


CLASSES = "classes(class) AS (VALUES ('CCAT'), ('ECAT'), ('GCAT'), ('MCAT'))"
TRAIN = f"train AS ({_documents('train_lines')})"
TEST = f"test AS ({_documents('test_lines')})"
FREQUENCIES = """frequencies AS (
    SELECT doc_id, token, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS token FROM test) GROUP BY ALL)"""
STORIES = f"""stories AS (
    SELECT doc_id, wire, published_at, received_at, label_text AS labels, {tokens("body")} AS tokens
    FROM (SELECT DISTINCT * FROM feed_docs))"""


def model(
    name: str = "model",
    training: str = "SELECT 0 AS member, * FROM train",
    classes: str = "SELECT 0 AS member, class FROM classes",
) -> str:
    """Build the CTEs ``<name>`` (statistics per member and class) and ``<name>_counts`` (term counts)."""
    return f"""
    {name}_classes AS ({classes}),
    {name}_training AS MATERIALIZED ({training}),
    {name}_tokens AS MATERIALIZED (SELECT member, labels, unnest(tokens) AS token FROM {name}_training),
    {name}_counts AS MATERIALIZED (
        SELECT member, class, token, count(*) AS n
        FROM {name}_tokens JOIN {name}_classes USING (member) WHERE contains(labels, class) GROUP BY ALL),
    {name} AS MATERIALIZED (
        SELECT member, class, 1 AS m, count(*) OVER (PARTITION BY member) AS k,
            (SELECT count(*) FROM {name}_training WHERE member = c.member AND contains(labels, class)) AS class_docs,
            (SELECT count(*) FROM {name}_tokens WHERE member = c.member AND contains(labels, class)) AS class_tokens,
            (SELECT count(*) FROM {name}_training WHERE member = c.member) AS n_docs,
            (SELECT count(DISTINCT token) FROM {name}_tokens WHERE member = c.member) AS vocab_size
        FROM {name}_classes c)"""


LOGPRIOR = "ln((class_docs + m / k) / (n_docs + m))"
LOGLIK = "ln((coalesce(n, 0) + m / vocab_size) / (class_tokens + m))"
CLASS_RANK = "row_number() OVER (PARTITION BY member, doc_id ORDER BY round(score, 6) DESC, class)"


def scores(
    name: str = "scores",
    documents: str = "SELECT 0 AS member, * FROM test",
    of: str = "model",
) -> str:
    """Build the CTE ``<name>``: each class's ``score`` and rank (``place``) for every document that has tokens."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT *, {CLASS_RANK} AS place FROM (
            SELECT member, doc_id, labels, class, count(*) AS n_tokens, any_value({LOGPRIOR}) + sum({LOGLIK}) AS score
            FROM (SELECT member, doc_id, labels, unnest(tokens) AS token FROM ({documents}))
            JOIN (SELECT * FROM {of} WHERE vocab_size > 0) USING (member)
            LEFT JOIN {of}_counts USING (member, class, token)
            GROUP BY member, doc_id, labels, class))"""


TRAINED = f"{CLASSES}, {TRAIN}, {model()}"
PREDICTIONS = """predictions AS (
    SELECT member, doc_id, labels, n_tokens, class AS prediction, score,
        coalesce(contains(labels, class), false) AS is_correct
    FROM scores WHERE place = 1)"""
CLASSIFIED = f"{TRAINED}, {TEST}, {scores()}, {PREDICTIONS}"
ACCURACY = """count(is_correct) AS total, count(*) FILTER (is_correct) AS correct,
    count(*) FILTER (is_correct) / nullif(count(is_correct), 0) AS accuracy"""
REPORT = "'Percent correct: ' || correct || '/' || total || ' = ' || (accuracy * 100) || '%' AS report"

SAVED_COUNTS = r"""
    count_fields AS (
        SELECT model_name, fields,
            coalesce(len(fields) = 3 AND fields[1] IN (FROM classes)
                AND regexp_full_match(fields[3], '[0-9]{1,15}'), false) AS is_valid
        FROM (SELECT model_name, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS fields FROM count_lines)),
    saved_counts AS (
        SELECT model_name, fields[1] AS class, fields[2] AS token, try_cast(fields[3] AS BIGINT) AS n
        FROM count_fields WHERE is_valid)"""

DECLARED_TOTALS = """
    declared AS (
        SELECT model_name, class,
            coalesce(sum(amount) FILTER (counter_name = class), 0)::BIGINT AS class_docs,
            coalesce(sum(amount) FILTER (counter_name = class || 'WORDS'), 0)::BIGINT AS class_tokens,
            coalesce(sum(amount) FILTER (counter_name = 'TOTALDOCUMENTS'), 0)::BIGINT AS n_docs,
            coalesce(sum(amount) FILTER (counter_name = 'UNIQUEWORDS'), 0)::BIGINT AS vocab_size
        FROM model_counters, classes GROUP BY model_name, class)"""

CLASSIFIED_BY_SAVED_MODELS = f"""{CLASSES}, {TEST}, {SAVED_COUNTS}, {DECLARED_TOTALS},
    model AS MATERIALIZED (
        SELECT model_name AS member, 1 AS m, 4 AS k, * FROM declared
        QUALIFY min(least(class_docs, class_tokens, n_docs, vocab_size - 1)) OVER (PARTITION BY model_name) >= 0),
    model_counts AS (SELECT model_name AS member, class, token, sum(n) AS n FROM saved_counts GROUP BY ALL),
    {scores(documents="SELECT * FROM test, (SELECT DISTINCT member FROM model)")}, {PREDICTIONS}"""


def saved_scores(table: str) -> str:
    """Build the CTE ``saved_scores``, which parses a table's valid score lines into columns."""
    pattern = r"^<labels>([^\t]*)<id>([^\t]*)\t([CEGM]CAT) (-?[0-9]+(?:\.[0-9]+)?(?:[Ee][+-]?[0-9]+)?)$"
    return f"""
    saved_scores AS (
        SELECT * EXCLUDE (line, fields), fields.labels, fields.doc_id, fields.class,
            try_cast(fields.number AS DOUBLE) AS score
        FROM (SELECT *, regexp_extract(line, '{pattern}', ['labels', 'doc_id', 'class', 'number']) AS fields
              FROM {table})
        WHERE isfinite(try_cast(fields.number AS DOUBLE)))"""
