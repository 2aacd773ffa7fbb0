"""Independent DuckDB reference SQL for testing the ingestion queries."""

from clickloom.layout import IMPRESSIONS

NUMERIC = IMPRESSIONS.numeric
CATEGORICAL = IMPRESSIONS.categorical


def expand_template(names, template: str, separator: str = ", ") -> str:
    """Substitute each name for '@' in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


NULL_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def number(field: str) -> str:
    return f"""CASE WHEN regexp_full_match({field},
                             ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                         AND isfinite(try_cast(trim({field}) AS DOUBLE))
                    THEN try_cast(trim({field}) AS DOUBLE) END"""


def split_lines(origin: str) -> str:
    """Build SQL for each line's named raw fields, ``field_count`` and load status (``fate``)."""
    columns = ("label",) * (origin == "train") + IMPRESSIONS.features
    field_exprs = ", ".join(
        f"f[{index}] AS {name}" for index, name in enumerate(columns, 1)
    )
    bad_label_clause = (
        f"WHEN coalesce({number('f[1]')}, 2) NOT IN (0, 1) THEN 'bad_label'"
    )
    return f"""
    SELECT line_id, file_name, len(f) AS field_count, {field_exprs},
           CASE WHEN f IS NULL OR f = [''] THEN 'blank'
                WHEN len(f) > {len(columns)} THEN 'too_many_fields'
                {bad_label_clause * (origin == "train")} ELSE 'loaded' END AS fate
    FROM (SELECT *, string_split(regexp_replace(raw_line, '\\r$', ''), chr(9)) AS f
          FROM {origin}_lines)"""


TYPED_FEATURES = f"""{expand_template(NUMERIC, number("@") + " AS @")},
    {expand_template(CATEGORICAL, f"CASE WHEN @ NOT IN {NULL_TOKENS} THEN @ END AS @")}"""

BAD_NUMBER = f"coalesce(@ NOT IN {NULL_TOKENS} AND {number('@')} IS NULL, false)"

INGEST_TRAIN_LINES = f"""
SELECT line_id, ({number("label")})::INT AS label, {TYPED_FEATURES}
FROM ({split_lines("train")}) WHERE fate = 'loaded'"""

INGEST_TEST_LINES = f"""
SELECT line_id, {TYPED_FEATURES} FROM ({split_lines("test")}) WHERE fate = 'loaded'"""

VALIDATE_TRAIN_LINES = f"""
SELECT line_id, file_name, replace(fate, 'loaded', 'bad_number') AS reason,
       culprit[1] AS column_name, culprit[2] AS raw_value, field_count::INT AS field_count
FROM (SELECT *, CASE WHEN fate = 'too_many_fields' THEN [] WHEN fate = 'bad_label'
                     THEN ['label', label] {expand_template(NUMERIC, f"WHEN {BAD_NUMBER} THEN ['@', @]", " ")}
                END AS culprit
      FROM ({split_lines("train")}) WHERE fate != 'blank')
WHERE culprit IS NOT NULL"""

INGEST_STRICT_LINES = f"""
SELECT * FROM ({INGEST_TRAIN_LINES}) ANTI JOIN ({VALIDATE_TRAIN_LINES}) USING (line_id)"""

INGEST_FILE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{origin}' AS origin, file_name, count(*) AS total_lines,
           count(*) FILTER (fate = 'blank') AS blank_lines,
           count(*) FILTER (fate NOT IN ('blank', 'loaded')) AS rejected_lines,
           count(*) FILTER (fate = 'loaded') AS loaded_lines,
           count(*) FILTER (fate = 'loaded' AND field_count < {expected_fields}) AS short_lines,
           sum(if(fate = 'loaded', {expand_template(NUMERIC, BAD_NUMBER + "::INT", " + ")}, 0))::BIGINT
               AS coerced_cells
    FROM ({split_lines(origin)}) GROUP BY file_name"""
    for origin, expected_fields in (("train", 40), ("test", 39))
)

GET_FIRST_IMPRESSIONS = f"""
SELECT impression_id, (row_number() OVER (ORDER BY impression_id))::INT AS row_no, label,
       {expand_template(NUMERIC, "CASE WHEN isfinite(@) THEN @ END AS @")}, {expand_template(CATEGORICAL, "@")}
FROM impressions ORDER BY impression_id LIMIT 10000"""
