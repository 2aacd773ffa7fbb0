"""Independent DuckDB reference queries used to test the output of the report jobs."""

from clickloom.features.sql import filled, unpivot_sql
from clickloom.models.sql import linear_scores
from clickloom.profiling.sql import (
    IV_RANKING,
    LABEL_CORRELATION_RANKING,
    MISSING_VALUES,
)
from clickloom.sources.sql import (
    CATEGORICAL,
    INGEST_STRICT_LINES,
    INGEST_TRAIN_LINES,
    NUMERIC,
)

FEATURE_REPORT_JOB = f"""
WITH impressions AS MATERIALIZED (SELECT line_id AS impression_id, * FROM ({INGEST_TRAIN_LINES})),
     missing AS ({MISSING_VALUES}), information AS ({IV_RANKING}),
     correlated AS (FROM ({LABEL_CORRELATION_RANKING}) WHERE r IS NOT NULL)
SELECT count(*) AS records, avg(label) AS positive_share, avg(1 - label) AS negative_share,
       (SELECT count(*)::INT FROM missing) AS features_with_missing,
       (SELECT count(*)::INT FROM missing WHERE kind = 'numeric') AS numeric_with_missing,
       (SELECT count(*)::INT FROM missing WHERE kind = 'categorical') AS categorical_with_missing,
       (SELECT feature FROM information WHERE rank_no = 1) AS top_iv_feature,
       (SELECT iv FROM information WHERE rank_no = 1) AS top_iv,
       (SELECT count(*)::INT FROM information WHERE iv > 0.3) AS strong_iv_features,
       (SELECT feature FROM correlated WHERE rank_no = 1) AS top_corr_feature,
       (SELECT r FROM correlated WHERE rank_no = 1) AS top_corr,
       (SELECT count(*)::INT FROM correlated WHERE abs(r) > 0.5) AS strong_corr_features
FROM impressions"""

COLUMN_KINDS = (
    ("target", ("label",), "'Target variable (classification label)'"),
    ("numeric", NUMERIC, "'Numerical feature ' || upper(feature)"),
    ("categorical", CATEGORICAL, "'Categorical feature ' || upper(feature)"),
)

PROFILE_REPORT_JOB = f"WITH sound AS MATERIALIZED ({INGEST_STRICT_LINES})" + " UNION ALL ".join(
    f"""
    SELECT feature AS column_name, '{kind}' AS kind, {description} AS description,
           count(*) AS row_count, count(*) - count(x) AS missing_count,
           count(DISTINCT x) AS distinct_count
    FROM {unpivot_sql("sound", names)} GROUP BY feature"""
    for kind, names, description in COLUMN_KINDS
)

FEATURE_DRIFT_JOB = f"""
WITH traffic AS (SELECT false AS is_new, * EXCLUDE (label) FROM impressions
                 UNION ALL BY NAME SELECT true AS is_new, * FROM unlabelled_impressions),
     numbers AS MATERIALIZED (
         SELECT is_new, feature, x FROM {unpivot_sql("traffic", NUMERIC)}
         UNION ALL SELECT false, 'probability', probability FROM ({linear_scores("impressions")})
         UNION ALL SELECT true, 'probability', probability
                   FROM ({linear_scores("unlabelled_impressions")})),
     edges AS (
         SELECT feature, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts
         FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM numbers
               WHERE isfinite(x) AND NOT is_new GROUP BY feature)),
     binned AS (
         SELECT is_new, feature,
                if(isfinite(x), coalesce(len([c FOR c IN cuts IF c < x]), 0)::TEXT, 'missing') bin
         FROM numbers LEFT JOIN edges USING (feature)
         UNION ALL
         SELECT is_new, feature,
                CASE WHEN x = 'UNK' THEN 'missing'
                     WHEN sum((NOT is_new)::INT) OVER (PARTITION BY feature, x) >= 100 THEN '=' || x
                     ELSE 'other' END
         FROM {filled("traffic")}),
     shares AS (
         SELECT feature, bin,
                sum((NOT is_new)::INT) / (SELECT greatest(count(*), 1) FROM impressions) AS p,
                sum(is_new::INT) / (SELECT greatest(count(*), 1) FROM unlabelled_impressions) AS q
         FROM binned GROUP BY feature, bin)
SELECT *, (row_number() OVER (ORDER BY round(psi, 9) DESC, feature))::INT AS rank_no
FROM (SELECT feature, count(*) AS bin_count, sum((q - p) * ln((q + 1e-10) / (p + 1e-10))) AS psi,
             sum(if(bin = 'missing', p, 0)) AS old_missing_share,
             sum(if(bin = 'missing', q, 0)) AS new_missing_share
      FROM shares GROUP BY feature)"""
