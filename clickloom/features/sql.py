"""Independent DuckDB SQL reference implementations for testing the preprocessing queries."""

from itertools import combinations

from clickloom.sources.sql import CATEGORICAL, NUMERIC, expand_template


def unpivot_sql(table: str, features, value_template: str = "@") -> str:
    """Return SQL that unpivots the feature columns into ``feature`` and value ``x`` rows."""
    return f"""(SELECT *, unnest([{expand_template(features, "'@'")}]) AS feature,
                       unnest([{expand_template(features, value_template)}]) AS x FROM {table})"""


def pivot_sql(features, value_expr: str) -> str:
    return expand_template(features, f"max({value_expr}) FILTER (feature = '@') AS @")


def feature_names_sql(features) -> str:
    return f"""(SELECT unnest([{expand_template(features, "'@'")}]) AS feature,
                       unnest(range({len(features)})) AS place)"""


def filled(table: str) -> str:
    return unpivot_sql(table, CATEGORICAL, "coalesce(@, 'UNK')")


NUMERIC_VALUES = unpivot_sql("impressions", NUMERIC)
FINITE_NUMERIC_VALUES = (
    f"(SELECT impression_id, label, feature, x FROM {NUMERIC_VALUES} WHERE isfinite(x))"
)
LOG_TRANSFORM_EXPR = "ln(1 + greatest(if(isfinite(x), x, median), -0.999::DOUBLE))"

FIT_NUMERIC_PARAMS = f"""
SELECT feature, median, if(min(y) = max(y), min(y), favg(y)) AS mean,
       greatest(stddev_samp(y), 1e-9) AS scale,
       if(min(y) = max(y), 1, stddev_pop(y)) AS population_scale
FROM (SELECT feature, median, if(median IS NULL, NULL, {LOG_TRANSFORM_EXPR}) AS y
      FROM {NUMERIC_VALUES}
      LEFT JOIN (SELECT feature, median(x) AS median FROM {FINITE_NUMERIC_VALUES} GROUP BY feature)
          USING (feature))
GROUP BY feature, median"""

CATEGORY_FREQUENCIES = f"""
SELECT feature, x AS category, count(*) AS freq FROM {filled("impressions")} GROUP BY feature, x"""

FIT_CODE_MAPS = f"""
SELECT feature, category, sum(freq)::BIGINT AS freq,
       if(category = 'UNK', -1,
          row_number() OVER (PARTITION BY feature ORDER BY sum(freq) DESC, category) - 1
       )::INT AS code
FROM ({CATEGORY_FREQUENCIES} UNION ALL SELECT feature, 'UNK', 0 FROM {feature_names_sql(CATEGORICAL)})
GROUP BY feature, category HAVING sum(freq) >= 100 OR category = 'UNK'"""

FIT_ORDINAL_CODES = f"""
SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category) - 1 AS code,
       freq > 100 AS frequent
FROM ({CATEGORY_FREQUENCIES})"""

PREPROCESSOR_SAVE_AND_LOAD = f"""
SELECT feature, (place + 1)::INT AS feature_no, median, mean, scale, high_freq, code_count
FROM {feature_names_sql(NUMERIC + CATEGORICAL)}
LEFT JOIN ({FIT_NUMERIC_PARAMS}) USING (feature)
LEFT JOIN (SELECT feature, count(*)::INT AS code_count,
                  coalesce(list(category ORDER BY freq DESC, category) FILTER (freq >= 100), [])
                      AS high_freq
           FROM ({FIT_CODE_MAPS}) GROUP BY feature) USING (feature)"""


def standardise_sql(
    table: str, params_sql: str = FIT_NUMERIC_PARAMS, scale: str = "scale"
) -> str:
    return f"""
    SELECT impression_id, feature, ({LOG_TRANSFORM_EXPR} - mean) / {scale} AS input
    FROM {unpivot_sql(table, NUMERIC)} JOIN ({params_sql}) USING (feature)"""


def encode_categories_sql(table: str, codes_sql: str = FIT_CODE_MAPS) -> str:
    return f"""
    SELECT impression_id, c.feature, coalesce(own.code, fallback.code, -1) AS input
    FROM {filled(table)} c
    LEFT JOIN ({codes_sql}) own ON own.feature = c.feature AND own.category = x
    LEFT JOIN ({codes_sql}) fallback ON fallback.feature = c.feature AND fallback.category = 'UNK'"""


FREQUENCY_FEATURE_MATRIX = f"""
SELECT impression_id, label, {pivot_sql(NUMERIC, "round(input, 6)")},
       {pivot_sql(CATEGORICAL, "try_cast(input AS INT)")}
FROM ({standardise_sql("impressions")} UNION ALL {encode_categories_sql("impressions")})
JOIN (SELECT impression_id, label FROM impressions) USING (impression_id)
GROUP BY impression_id, label"""

FREQUENT_ORDINALS = (
    f"SELECT * FROM ({FIT_ORDINAL_CODES}) WHERE frequent OR category = 'UNK'"
)

ORDINAL_FEATURE_MATRIX = f"""
SELECT impression_id, label, {pivot_sql(NUMERIC, "input")},
       {pivot_sql(CATEGORICAL, "try_cast(input AS BIGINT)")}
FROM ({standardise_sql("impressions", scale="population_scale")}
      UNION ALL {encode_categories_sql("impressions", FREQUENT_ORDINALS)})
JOIN (SELECT impression_id, label FROM impressions) USING (impression_id)
GROUP BY impression_id, label"""

UNLABELLED_FEATURE_VECTORS = f"""
SELECT impression_id, list(coalesce(input, 0)::FLOAT ORDER BY place) AS features
FROM ({standardise_sql("unlabelled_impressions")} UNION ALL {encode_categories_sql("unlabelled_impressions")})
JOIN {feature_names_sql(NUMERIC + CATEGORICAL)} USING (feature) GROUP BY impression_id"""


def saved_sections_sql(artifact: str, section: str) -> str:
    return f"""(SELECT entry.key AS feature, entry.value AS part
                FROM (SELECT unnest(map_entries((json_text -> '{section}')::MAP(VARCHAR, JSON)))
                          AS entry
                      FROM saved_preprocessors WHERE artifact_name = '{artifact}'))"""


def saved_code_maps_sql(artifact: str) -> str:
    return f"""
    SELECT feature, entry.key AS category, entry.value AS code,
           list_contains(known, entry.key) AS listed
    FROM (SELECT feature, (part -> 'high_freq')::VARCHAR[] AS known,
                 unnest(map_entries((part -> 'code_map')::MAP(VARCHAR, INT))) AS entry
          FROM {saved_sections_sql(artifact, "cat_params")})"""


def apply_saved_preprocessor_sql(table: str, artifact: str) -> str:
    """Return SQL that applies a saved preprocessor, producing ``impression_id, feature, input``."""
    param_cols = expand_template(
        ("median", "mean", "scale"), "(part ->> '@')::DOUBLE AS @"
    )
    params_sql = f"SELECT feature, {param_cols} FROM {saved_sections_sql(artifact, 'num_params')}"
    codes_sql = f"SELECT * FROM ({saved_code_maps_sql(artifact)}) WHERE listed OR category = 'UNK'"
    return f"({standardise_sql(table, params_sql)} UNION ALL {encode_categories_sql(table, codes_sql)})"


TRANSFORM_WITH_SAVED_PREPROCESSOR = f"""
SELECT impression_id, {pivot_sql(NUMERIC, "input")},
       {pivot_sql(CATEGORICAL, "try_cast(input AS INT)")}
FROM {apply_saved_preprocessor_sql("unlabelled_impressions", "network")} GROUP BY impression_id"""

REQUIRED_SECTIONS = ("num_params", "cat_params", "config")

SAVED_PREPROCESSOR_CHECK = f"""
SELECT artifact_name,
       CASE WHEN ({expand_template(REQUIRED_SECTIONS, "json_type(doc, '$.@') = 'OBJECT'", " AND ")}) IS NOT TRUE
                THEN 'unreadable'
            WHEN (doc -> '$.config.num_cols') IS DISTINCT FROM to_json({list(NUMERIC)})
                THEN 'numeric_mismatch'
            WHEN (doc -> '$.config.cat_cols') IS DISTINCT FROM to_json({list(CATEGORICAL)})
                THEN 'categorical_mismatch'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(json_extract(doc, '$.cat_params.*.high_freq[*]')), NULL)
           AS vocabulary_size
FROM (SELECT artifact_name, try_cast(json_text AS JSON) AS doc FROM saved_preprocessors)"""

VOCABULARY_COVERAGE = f"""
SELECT n.feature, count(*) FILTER (x != 'UNK' AND freq >= 100) AS known_rows,
       count(*) FILTER (x != 'UNK' AND freq < 100) AS rare_rows,
       count(*) FILTER (x != 'UNK' AND freq IS NULL) AS unseen_rows,
       count(*) FILTER (x = 'UNK') AS missing_rows,
       count(DISTINCT x) FILTER (x != 'UNK' AND freq IS NULL) AS unseen_categories,
       1 - known_rows / count(*) AS unknown_share
FROM {filled("unlabelled_impressions")} n
LEFT JOIN ({CATEGORY_FREQUENCIES}) f ON f.feature = n.feature AND category = x GROUP BY n.feature"""

VOCABULARY_REFRESH = f"""
SELECT feature, category, old_code, new_code, coalesce(freq, 0) AS freq,
       CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'dropped'
            WHEN old_code = new_code THEN 'kept' ELSE 'recoded' END AS status
FROM (SELECT feature, category, code AS old_code FROM ({saved_code_maps_sql("network")}))
FULL JOIN (SELECT feature, category, code AS new_code FROM ({FIT_CODE_MAPS}))
    USING (feature, category)
LEFT JOIN ({CATEGORY_FREQUENCIES}) USING (feature, category)
WHERE category != 'UNK'"""

DECILE_BINS = f"""
SELECT feature, (row_number() OVER rising - 1)::INT AS bin_no, edge AS lower_edge,
       lead(edge) OVER rising AS upper_edge
FROM (SELECT DISTINCT feature, unnest([
          xs[k * (n - 1) // 10 + 1] + (k * (n - 1) % 10) / 10
              * (xs[(k * (n - 1) + 9) // 10 + 1] - xs[k * (n - 1) // 10 + 1])
          FOR k IN range(11)]) AS edge
      FROM (SELECT feature, list(x ORDER BY x) xs, count(*) n FROM {FINITE_NUMERIC_VALUES} GROUP BY 1))
WINDOW rising AS (PARTITION BY feature ORDER BY edge)"""

DECILE_BINNED_VALUES = f"""
SELECT * FROM {FINITE_NUMERIC_VALUES} JOIN ({DECILE_BINS}) USING (feature)
WHERE x <= upper_edge AND (x > lower_edge OR bin_no = 0)"""

EQUAL_FREQUENCY_BINNING = f"""
SELECT impression_id, label, {pivot_sql(NUMERIC, "bin_no")}
FROM (SELECT impression_id, label FROM impressions)
LEFT JOIN ({DECILE_BINNED_VALUES}) USING (impression_id, label) GROUP BY impression_id, label"""

TARGET_ENCODING_TABLE = f"""
SELECT *, (click_count + 100 * prior) / (row_count + 100) AS encoded
FROM (SELECT feature, x AS category, count(*) AS row_count, sum(label)::BIGINT AS click_count,
             (SELECT avg(label) FROM impressions) AS prior
      FROM {filled("impressions")} GROUP BY feature, x)"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
WITH everything AS (
    SELECT 'train' AS origin, (impression_id % 5 + 5) % 5 AS fold, * FROM impressions
    UNION ALL BY NAME SELECT 'test' AS origin, 5 AS fold, * FROM unlabelled_impressions
), priors AS (
    SELECT *, (sum(label) OVER () - coalesce(sum(label) OVER own, 0))
              / nullif(count(label) OVER () - count(label) OVER own, 0) AS prior
    FROM everything WINDOW own AS (PARTITION BY fold)
), rates AS (
    SELECT origin, impression_id, label, feature,
           (coalesce(sum(label) OVER alike, 0) - coalesce(sum(label) OVER own, 0) + 100 * prior)
           / (count(label) OVER alike - count(label) OVER own + 100) AS rate
    FROM {filled("priors")}
    WINDOW alike AS (PARTITION BY feature, x), own AS (PARTITION BY feature, x, fold)
)
SELECT origin, impression_id, label, {pivot_sql(CATEGORICAL, "rate")} FROM rates GROUP BY 1, 2, 3"""


def feature_cross_sql(left_col: str, right_col: str) -> str:
    return f"""if(n_{left_col}_{right_col} < 100, -1,
                  dense_rank() OVER (ORDER BY n_{left_col}_{right_col} DESC, {left_col}, {right_col}) - 1)::INT
               AS {left_col}_{right_col}"""


CATEGORY_CROSS_FEATURES = f"""
SELECT impression_id, label,
       {feature_cross_sql("c1", "c10")}, {feature_cross_sql("c5", "c6")}, {feature_cross_sql("c5", "c14")}
FROM (SELECT *, count(*) OVER (PARTITION BY c1, c10) AS n_c1_c10,
             count(*) OVER (PARTITION BY c5, c6) AS n_c5_c6,
             count(*) OVER (PARTITION BY c5, c14) AS n_c5_c14
      FROM (SELECT impression_id, label, {expand_template(CATEGORICAL, "coalesce(@, 'UNK') AS @")}
            FROM impressions))"""

NUMERIC_INTERACTION_FEATURES = f"""
SELECT impression_id, label,
       [{", ".join(f"{a} * {b}" for a, b in combinations(NUMERIC, 2))}] AS products
FROM (SELECT impression_id, {pivot_sql(NUMERIC, "coalesce(input, 0)")}
      FROM ({standardise_sql("impressions")}) GROUP BY impression_id)
JOIN (SELECT impression_id, label FROM impressions) USING (impression_id)"""
