"""DuckDB reference SQL for the expected results of the fraud queries."""

from millrace.plans.duckdb_sql import (
    CLOCK,
    DATE,
    csv_fields,
    to_finite_number,
    finite_or_null,
    id_bucket,
    to_integer,
    tree_margins,
)
from millrace.plans.fraud.transactions import (
    ANONYMOUS_FEATURES,
    EXPORT_FEATURES,
    FEATURES,
)

TYPED_CTE = f"""
typed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, txn_id,
        if({id_bucket("txn_id")} < 80, 'train', 'test') AS split,
        {", ".join(f"{finite_or_null(name)} AS {name}" for name in FEATURES)},
        {to_integer("fraud_class")} AS label
    FROM card_transactions),
stacked AS (
    SELECT row_no, unnest({FEATURES}) AS column_name, unnest([{", ".join(FEATURES)}]) AS value
    FROM typed)"""

FIT_AGGREGATES = f"""
    [{", ".join(f"median({name})" for name in FEATURES)}] AS medians,
    min(amount) AS low, max(amount) AS high"""


def scale_amount(amount: str) -> str:
    low = "(SELECT low FROM fitted)"
    high = "(SELECT high FROM fitted)"
    return (
        f"if({low} = {high}, 0 * {amount} + 0.5, ({amount} - {low}) / ({high} - {low}))"
    )


def _impute_median(value: str, feature: str) -> str:
    return f"coalesce({value}, (SELECT medians[{FEATURES.index(feature) + 1}] FROM fitted))"


IMPUTED_FEATURES = f"""
    {scale_amount(_impute_median("amount", "amount"))} AS normalized_amount,
    {", ".join(f"{_impute_median(name, name)} AS {name}" for name in ANONYMOUS_FEATURES)}"""

SETS_FITTED_ON_TRAIN = f"""
WITH {TYPED_CTE}, fitted AS MATERIALIZED (SELECT {FIT_AGGREGATES} FROM typed WHERE split = 'train')
SELECT txn_id, split, {IMPUTED_FEATURES}, label FROM typed
"""

PREPARED_REQUESTS = f"""
WITH {TYPED_CTE}, fitted AS MATERIALIZED (SELECT {FIT_AGGREGATES} FROM typed),
entries AS (
    SELECT request_id, coalesce(len(features) = 29, false) AS is_ok,
        [{finite_or_null("entry")} FOR entry IN features] AS known,
        {", ".join(f"known[{pos}] AS {name}" for pos, name in enumerate(FEATURES, start=1))}
    FROM score_requests)
SELECT request_id, if(is_ok, 'ok', 'rejected') AS status,
    if(is_ok, 29 - list_count(known), NULL)::INTEGER AS missing_count,
    if(is_ok, [normalized_amount, {", ".join(ANONYMOUS_FEATURES)}], NULL) AS prepared
FROM (SELECT request_id, is_ok, known, {IMPUTED_FEATURES} FROM entries)
"""

SPLIT_ASSIGNMENTS = f"""
SELECT txn_id, count(*) AS copies, {id_bucket("txn_id")} AS bucket,
    if(bucket < 80, 'train', 'test') AS split
FROM card_transactions GROUP BY txn_id
"""

FEATURE_VECTORS = f"""
WITH {TYPED_CTE}
SELECT txn_id,
    CASE WHEN list_count(entries) < 29 THEN 'missing_feature'
         WHEN label IN (0, 1) THEN 'ok' ELSE 'bad_label' END AS status,
    (29 - list_count(entries))::INTEGER AS missing_count,
    if(status = 'ok', entries, NULL) AS features, label
FROM (SELECT txn_id, label, [{", ".join(FEATURES)}] AS entries FROM typed)
"""

MEDIANS = f"""
WITH {TYPED_CTE}
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
    median(value) AS median
FROM stacked GROUP BY ALL
"""

FEATURE_PROFILE = f"""
WITH {TYPED_CTE}
SELECT column_name, count(value) AS value_count, count(DISTINCT value) AS distinct_count,
    avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
    max(value) AS max_value
FROM stacked GROUP BY ALL
"""

FEATURE_VERDICTS = f"""
WITH {TYPED_CTE},
filled AS (
    SELECT row_no, column_name, list_position({FEATURES}, column_name) AS place,
        coalesce(value, median(value) OVER (PARTITION BY column_name)) AS value
    FROM stacked),
columns AS (SELECT column_name, count(DISTINCT value) > 1 AS varies FROM filled GROUP BY ALL),
strong AS (
    SELECT b.column_name, a.column_name AS partner, a.place, corr(a.value, b.value) AS correlation
    FROM filled a JOIN filled b ON a.row_no = b.row_no AND a.place < b.place
    GROUP BY ALL HAVING isfinite(correlation) AND abs(correlation) > 0.9)
SELECT column_name AS feature_name,
    CASE WHEN NOT varies THEN 'constant' WHEN partner IS NULL THEN 'kept' ELSE 'correlated' END
        AS verdict,
    partner, correlation
FROM columns LEFT JOIN strong USING (column_name)
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY place) = 1
"""

_MARGINS = f"""
WITH RECURSIVE {TYPED_CTE},
inputs AS (SELECT row_no, [{", ".join(FEATURES)}] AS features FROM typed),
{tree_margins("fraud", "inputs", FEATURES)}"""

SAVED_MODEL_SCORES = f"""{_MARGINS}
SELECT model_id, txn_id, margin, 1 / (1 + exp(-margin)) AS fraud_probability,
    (margin > 0)::INTEGER AS prediction
FROM margins JOIN typed USING (row_no)
"""

SAVED_MODEL_ACCURACY = f"""{_MARGINS}
SELECT model_id,
    count(*) FILTER (label = 1 AND margin > 0) AS true_positives,
    count(*) FILTER (label = 0 AND margin > 0) AS false_positives,
    count(*) FILTER (label = 0 AND margin <= 0) AS true_negatives,
    count(*) FILTER (label = 1 AND margin <= 0) AS false_negatives,
    avg((label = (margin > 0)::INTEGER)::INTEGER) FILTER (label IN (0, 1)) AS accuracy,
    coalesce(accuracy >= 0.8, false) AS passed
FROM margins JOIN typed USING (row_no) GROUP BY model_id
"""

THRESHOLD_COMPARISON = f"""{_MARGINS}
SELECT model_id, cut_off_percent::INTEGER AS cut_off_percent,
    count(*) FILTER (label IN (0, 1) AND probability > cut_off_percent / 100) AS flagged_rows,
    count(*) FILTER (label = 1 AND probability > cut_off_percent / 100) AS caught_frauds,
    caught_frauds / nullif(flagged_rows, 0) AS "precision",
    caught_frauds / nullif(count(*) FILTER (label = 1), 0) AS recall
FROM (SELECT model_id, label, 1 / (1 + exp(-margin)) AS probability,
          unnest(range(5, 100, 5)) AS cut_off_percent
      FROM margins JOIN typed USING (row_no))
GROUP BY model_id, cut_off_percent
"""

REQUEST_DRIFT = f"""
WITH {TYPED_CTE},
ordered AS (
    SELECT column_name, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS known
    FROM stacked GROUP BY ALL),
deciles AS MATERIALIZED (
    SELECT column_name, [known[(tenth * len(known) + 9) // 10] FOR tenth IN range(1, 10)] AS edges
    FROM ordered),
cells AS (
    SELECT column_name, value, false AS is_request FROM stacked
    UNION ALL
    SELECT unnest({FEATURES}), unnest([{finite_or_null("entry")} FOR entry IN features]), true
    FROM score_requests WHERE len(features) = 29),
bands AS (
    SELECT column_name,
        if(value IS NULL, NULL, len([edge FOR edge IN edges IF edge < value])) AS band,
        count(*) FILTER (NOT is_request) AS old_rows, count(*) FILTER (is_request) AS new_rows
    FROM cells JOIN deciles USING (column_name) GROUP BY ALL),
shares AS (
    SELECT *, greatest(old_rows, 0.5) / nullif(sum(old_rows) OVER feature, 0) AS expected,
        greatest(new_rows, 0.5) / nullif(sum(new_rows) OVER feature, 0) AS actual
    FROM bands WINDOW feature AS (PARTITION BY column_name))
SELECT column_name, sum(old_rows)::BIGINT AS history_rows, sum(new_rows)::BIGINT AS request_rows,
    sum((actual - expected) * ln(actual / expected)) AS stability_index,
    coalesce(stability_index > 0.25, false) AS has_drifted
FROM shares GROUP BY column_name
"""

_FILES = f"""
lines AS (
    SELECT line_id, file_id,
        [trim(quoted, ' ') FOR quoted IN {csv_fields("line_text")}] AS fields,
        line_id = min(line_id) OVER (PARTITION BY file_id) AS is_header
    FROM card_csv_lines WHERE trim(line_text, ' ') <> ''),
headers AS (SELECT file_id, fields AS names FROM lines WHERE is_header),
body AS (SELECT * FROM lines JOIN headers USING (file_id) WHERE NOT is_header)"""

_REQUIRED = [*EXPORT_FEATURES, "Class"]

PARSED_LINES = f"""
WITH {_FILES},
picked AS MATERIALIZED (
    SELECT *, [fields[list_position(names, name)] FOR name IN {_REQUIRED}] AS texts FROM body),
checked AS MATERIALIZED (
    SELECT *, [{to_finite_number("text")} FOR text IN texts] AS numbers,
        CASE WHEN list_sort([name FOR name IN names IF list_contains({_REQUIRED}, name)])
                 IS DISTINCT FROM list_sort({_REQUIRED}) THEN 'bad_header'
             WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
             WHEN list_count(numbers) < len([text FOR text IN texts IF text <> ''])
                 OR texts[30] <> '' AND {to_integer("texts[30]")} IS NULL THEN 'bad_value'
             ELSE 'ok' END AS status
    FROM picked)
SELECT line_id, file_id, status,
    {", ".join(f"kept[{pos}] AS {name}" for pos, name in enumerate(FEATURES, start=1))},
    kept[30]::INTEGER AS label
FROM (SELECT *, if(status = 'ok', numbers, NULL) AS kept FROM checked)
"""

INFERRED_SCHEMAS = f"""
WITH {_FILES},
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS text
    FROM body WHERE len(fields) = len(names) AND fields <> names),
columns AS (
    SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers)
SELECT file_id, column_no::INTEGER AS column_no, column_name, count(text) AS value_count,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count({to_integer("text")}) THEN 'int'
        WHEN count({to_integer("text", "BIGINT")}) THEN 'bigint'
        WHEN count({to_finite_number("text")}) THEN 'double'
        WHEN count(TRY_CAST(text AS TIMESTAMP)) FILTER (regexp_full_match(text, '{DATE} {CLOCK}'))
            THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM columns LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no, column_name
"""

_REQUEST_MARGINS = f"""
WITH RECURSIVE
inputs AS (SELECT request_id AS row_no, features FROM score_requests WHERE len(features) = 29),
{tree_margins("fraud", "inputs", FEATURES)}
SELECT model_id, row_no AS request_id, margin FROM margins
"""

ANSWERS_AS_OF_REQUEST = f"""
WITH offers AS (
    SELECT model_id, passed, TIMESTAMP '2024-02-01'
        + to_months(3 * (row_number() OVER (ORDER BY model_id) - 1)::INTEGER) AS offered_at
    FROM ({SAVED_MODEL_ACCURACY})),
served AS (
    SELECT request_id,
        (SELECT max(model_id) FROM offers WHERE passed AND offered_at <= requested_at) AS model_id
    FROM score_requests)
SELECT request_id, model_id,
    if(model_id IS NULL, 'no_model', if(margin IS NULL, 'rejected', 'scored')) AS status,
    1 / (1 + exp(-margin)) AS fraud_probability, (margin > 0)::INTEGER AS prediction
FROM served LEFT JOIN ({_REQUEST_MARGINS}) USING (model_id, request_id)
"""
