"""Independent DuckDB SQL reference implementations of the profiling queries, used in tests."""

from clickloom.features.sql import (
    DECILE_BINNED_VALUES,
    FINITE_NUMERIC_VALUES,
    NUMERIC_VALUES,
    filled,
    unpivot_sql,
    feature_names_sql,
)
from clickloom.sources.sql import CATEGORICAL, NUMERIC, expand_template

TOTAL_ROW_COUNT = "(SELECT count(*) FROM impressions)"
CATEGORIES = unpivot_sql("impressions", CATEGORICAL)
LABEL_AND_NUMBERS = unpivot_sql("impressions", (*NUMERIC, "label"), "@::DOUBLE")


def percent(count_expr: str) -> str:
    return f"round_even(10000 * {count_expr} / {TOTAL_ROW_COUNT}, 0) / 100"


def rank_by(order_by: str, partition_by: str = "") -> str:
    return f"(row_number() OVER ({partition_by and 'PARTITION BY ' + partition_by} ORDER BY {order_by}))::INT"


LABEL_DISTRIBUTION = f"""
SELECT label, ['Negative(0)', 'Positive(1)'][label + 1] AS class_name, count(*) AS row_count,
       count(*) / {TOTAL_ROW_COUNT} AS share, {percent("count(*)")} AS percentage
FROM impressions GROUP BY label"""

MISSING_INDICATORS = f"""(
SELECT impression_id, feature, 'numeric' AS kind, (x IS NULL OR isnan(x))::INT AS gap FROM {NUMERIC_VALUES}
UNION ALL SELECT impression_id, feature, 'categorical', (x IS NULL)::INT FROM {CATEGORIES})"""

MISSING_VALUES = f"""
SELECT *, missing_pct > 20 AS severe, {rank_by("missing_count DESC, feature", "kind")} AS rank_no
FROM (SELECT feature, kind, count(*) AS missing_count, {percent("count(*)")} AS missing_pct
      FROM {MISSING_INDICATORS} WHERE gap = 1 GROUP BY feature, kind)"""

MISSINGNESS_CORRELATION = f"""
WITH gaps AS (
    SELECT * FROM {MISSING_INDICATORS} JOIN {feature_names_sql(NUMERIC + CATEGORICAL)} USING (feature)
    QUALIFY min(gap) OVER (PARTITION BY feature) < max(gap) OVER (PARTITION BY feature)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, sum(a.gap)::BIGINT AS missing_a,
       sum(b.gap)::BIGINT AS missing_b, sum(a.gap * b.gap)::BIGINT AS missing_both,
       corr(a.gap, b.gap) AS r
FROM gaps a JOIN gaps b USING (impression_id) WHERE a.place < b.place GROUP BY 1, 2"""

PROFILE_OVERVIEW = f"""
SELECT row_count, 40 AS column_count, 13 AS numeric_features, 26 AS categorical_features,
       missing_cells, missing_cells / (40 * row_count) AS missing_share,
       duplicate_rows, duplicate_rows / row_count AS duplicate_share, duplicate_groups
FROM (SELECT sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS duplicate_rows,
             count(*) FILTER (copies > 1) AS duplicate_groups,
             (SELECT sum(gap)::BIGINT FROM {MISSING_INDICATORS}) AS missing_cells
      FROM (SELECT count(*) AS copies FROM impressions
            GROUP BY label, {expand_template(NUMERIC, "if(isnan(@), NULL, @)")}, {expand_template(CATEGORICAL, "@")}))"""

PROFILE_NUMERIC = f"""
SELECT feature, count(*) FILTER (x IS NULL OR isnan(x)) AS missing_count,
       count(*) FILTER (isinf(x)) AS infinite_count, count(DISTINCT v) AS distinct_count,
       count(*) FILTER (v = 0) AS zero_count, count(*) FILTER (v < 0) AS negative_count,
       min(v) AS minimum, max(v) AS maximum, max(v) - min(v) AS value_range, fsum(v) AS total,
       favg(v) AS mean, var_samp(v) AS variance, stddev_samp(v) AS std,
       stddev_samp(v) / nullif(favg(v), 0) AS cv,
       CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END skewness,
       CASE WHEN count(v) < 4 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE kurtosis(v) END kurtosis,
       {expand_template(("05", "25", "50", "75", "95"), "quantile_cont(v, 0.@) AS p@")},
       p75 - p25 AS iqr, mad(v) AS mad
FROM (SELECT feature, x, if(isfinite(x), x, NULL) AS v FROM {NUMERIC_VALUES}) GROUP BY feature"""

NUMERIC_STATS = f"""
SELECT feature, missing_count, missing_count / {TOTAL_ROW_COUNT} AS missing_ratio, mean, std, minimum,
       p25 AS q25, p50 AS median, p75 AS q75, maximum
FROM ({PROFILE_NUMERIC})"""

RANGES = f"(SELECT feature, min(x) AS low, max(x) AS high FROM {FINITE_NUMERIC_VALUES} GROUP BY feature)"

HISTOGRAM_CELLS = f"""(
SELECT *, if(low = high, 0, least(floor(50 * (x - low) / (high - low)), 49))::INT AS bin_no
FROM {FINITE_NUMERIC_VALUES} JOIN {RANGES} USING (feature))"""

PROFILE_HISTOGRAMS = f"""
SELECT feature, bin_no, low + bin_no * (high - low) / 50 AS lower_edge,
       low + (bin_no + 1) * (high - low) / 50 AS upper_edge, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(if(low = high, 1, 50)))::INT AS bin_no FROM {RANGES})
LEFT JOIN (SELECT feature, bin_no, count(*) AS n FROM {HISTOGRAM_CELLS} GROUP BY 1, 2)
    USING (feature, bin_no)"""

LABEL_INTERACTION_GRID = f"""
SELECT feature, bin_no, label, count(*) AS row_count, favg(x) AS mean_value,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, bin_no) AS label_share
FROM {HISTOGRAM_CELLS} GROUP BY feature, bin_no, label"""

PROFILE_COMMON_VALUES = f"""
SELECT feature, {rank_by("count(*) DESC, x", "feature")} AS rank_no, x AS feature_value,
       count(*) AS row_count, count(*) / {TOTAL_ROW_COUNT} AS share
FROM {LABEL_AND_NUMBERS} WHERE isfinite(x) GROUP BY feature, x QUALIFY rank_no <= 10"""

PROFILE_EXTREME_VALUES = " UNION ALL ".join(
    f"""SELECT feature, '{side}' AS side, {rank_by(order_by, "feature")} AS rank_no,
               x AS feature_value, count(*) AS row_count
        FROM {FINITE_NUMERIC_VALUES} GROUP BY feature, x QUALIFY rank_no <= 10"""
    for side, order_by in (("smallest", "x"), ("largest", "x DESC"))
)

CATEGORY_COUNTS = (
    f"(SELECT feature, x, count(*) AS n FROM {CATEGORIES} GROUP BY feature, x)"
)

CATEGORY_TOP10 = f"""
SELECT feature, {rank_by("n DESC, x", "feature")} AS rank_no, x AS category, n AS row_count,
       {percent("n")} AS percentage
FROM {CATEGORY_COUNTS} WHERE x IS NOT NULL QUALIFY rank_no <= 10"""

CATEGORY_OVERVIEW = f"""
SELECT feature, cardinality, category AS top_category, percentage AS top_percentage
FROM (SELECT feature, count(x) AS cardinality FROM {CATEGORY_COUNTS} GROUP BY feature)
LEFT JOIN (SELECT * FROM ({CATEGORY_TOP10}) WHERE rank_no = 1) USING (feature)"""

PROFILE_CATEGORICAL = f"""
SELECT feature, count(*) - count(x) AS missing_count, count(DISTINCT x) AS distinct_count,
       count(x) FILTER (n = 1) AS unique_count, min(length(x))::INT AS min_length,
       avg(length(x)) AS mean_length, max(length(x))::INT AS max_length
FROM (SELECT feature, x, count(*) OVER (PARTITION BY feature, x) AS n FROM {CATEGORIES})
GROUP BY feature"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT impression_id, feature, if(isfinite(x), x, NULL) AS x FROM {LABEL_AND_NUMBERS}
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_rows,
       if(min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x),
          if(pair_rows = 2, sign(corr(a.x, b.x)), corr(a.x, b.x)), NULL) AS r
FROM cells a JOIN cells b USING (impression_id) GROUP BY 1, 2"""

LABEL_CORRELATION_RANKING = f"""
SELECT feature, r, {rank_by("abs(r) DESC NULLS LAST, feature")} AS rank_no,
       ['Very Weak', 'Weak', 'Moderate', 'Strong', 'Very Strong'][ceil(5 * abs(r))::INT] AS strength
FROM {feature_names_sql(NUMERIC)}
LEFT JOIN (SELECT feature, corr(x, label) AS r FROM {FINITE_NUMERIC_VALUES} GROUP BY feature
           HAVING min(x) < max(x) AND min(label) < max(label)) USING (feature)"""

HIGH_CORRELATION_PAIRS = f"""
SELECT feature_a, feature_b, r, {rank_by("abs(r) DESC, feature_a, feature_b")} AS rank_no
FROM ({CORRELATION_MATRIX})
WHERE try_cast(feature_a[2:] AS INT) < try_cast(feature_b[2:] AS INT) AND abs(r) > 0.7"""

CRAMERS_V_MATRIX = f"""
WITH cells AS (
    SELECT impression_id, feature, place, x
    FROM {unpivot_sql("impressions", (*CATEGORICAL, "label"), "@::VARCHAR")}
    JOIN {feature_names_sql((*CATEGORICAL, "label"))} USING (feature)
), observed AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, if(b.x IS NULL, NULL, a.x) AS u,
           if(a.x IS NULL, NULL, b.x) AS v, count(a.x || b.x) AS o
    FROM cells a JOIN cells b USING (impression_id) WHERE a.place < b.place GROUP BY 1, 2, 3, 4
), expected AS (
    SELECT *, sum(o) OVER (PARTITION BY feature_a, feature_b, u)
              * sum(o) OVER (PARTITION BY feature_a, feature_b, v)
              / nullif(sum(o) OVER (PARTITION BY feature_a, feature_b), 0) AS e
    FROM observed
), tests AS (
    SELECT feature_a, feature_b, sum(o)::BIGINT AS n,
           count(DISTINCT u) AS r, count(DISTINCT v) AS k,
           fsum((o - e) * (o - e) / nullif(e, 0)) + sum(o) - fsum(e) AS chi2
    FROM expected GROUP BY 1, 2
)
SELECT feature_a, feature_b, n AS pair_rows, r AS levels_a, k AS levels_b,
       CASE WHEN least(r, k) > 1 AND greatest(r, k) < n
            THEN sqrt(greatest(0, chi2 / n - (r - 1) * (k - 1) / (n - 1))
                      / (least(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)) - 1))
       END AS cramers_v
FROM tests"""


def woe_query(source_query: str, feature_cols: str, group_cols: str) -> str:
    """Build SQL for the weight of evidence of each group, partitioned by ``feature_cols``."""
    return f"""
    SELECT * EXCLUDE (groups), if(groups = 1, 0, ln((good_pct + 1e-10) / (bad_pct + 1e-10))) AS woe,
           (good_pct - bad_pct) * woe AS iv_part
    FROM (SELECT *, good / (sum(good) OVER whole + 1e-10) AS good_pct,
                 bad / (sum(bad) OVER whole + 1e-10) AS bad_pct, count(*) OVER whole AS groups
          FROM (SELECT {feature_cols}, {group_cols}, count(*) AS total, count(*) FILTER (label = 1) AS bad,
                       count(*) FILTER (label = 0) AS good, avg(label) AS bad_rate
                FROM ({source_query}) GROUP BY ALL)
          WINDOW whole AS (PARTITION BY {feature_cols}))"""


RANK_AND_BAND = f"""{rank_by("iv DESC, feature")} AS rank_no,
    CASE WHEN iv > 0.3 THEN 'strong' WHEN iv >= 0.1 THEN 'moderate' WHEN iv >= 0.02 THEN 'weak'
         ELSE 'none' END AS band"""

WOE_EQUAL_FREQUENCY = woe_query(
    DECILE_BINNED_VALUES, "feature", "bin_no, lower_edge, upper_edge"
)

EQUAL_WIDTH_CELLS = f"""
SELECT * FROM {FINITE_NUMERIC_VALUES} JOIN (
    SELECT feature, j::INT AS bin_no,
           if(j = 0, low - 1e-3 * (high - low), low + j * ((high - low) / 10)) AS lower_edge,
           if(j = 9, high, low + (j + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS j FROM {RANGES} WHERE low < high)
    UNION ALL SELECT feature, 4, low - 2e-4 * if(low = 0, 1, abs(low)), low
    FROM {RANGES} WHERE low = high
) USING (feature) WHERE x > lower_edge AND x <= upper_edge"""

WOE_EQUAL_WIDTH = woe_query(
    EQUAL_WIDTH_CELLS, "feature", "bin_no, lower_edge, upper_edge"
)

IV_RANKING = f"""
SELECT *, {RANK_AND_BAND}
FROM (SELECT feature, count(bin_no)::INT AS bin_count, coalesce(sum(iv_part), 0) AS iv
      FROM {feature_names_sql(NUMERIC)} LEFT JOIN ({WOE_EQUAL_FREQUENCY}) USING (feature) GROUP BY 1)"""

WOE_TREND_TOP5 = f"""
SELECT feature, {rank_by("bin_no", "feature")} - 1 AS point_no, rank_no, iv, lower_edge, upper_edge,
       woe
FROM ({WOE_EQUAL_FREQUENCY}) JOIN ({IV_RANKING}) USING (feature)
WHERE rank_no <= 5"""

WOE_DETAIL_TOP5 = f"""
SELECT feature, bin_no, rank_no, lower_edge, upper_edge, total AS sample_count,
       100 * total / {TOTAL_ROW_COUNT} AS sample_pct, bad, good, 100 * bad_rate AS bad_rate_pct, woe,
       iv_part, sum(iv_part) OVER (PARTITION BY feature) AS iv
FROM ({WOE_EQUAL_FREQUENCY}) JOIN ({LABEL_CORRELATION_RANKING}) USING (feature)
WHERE rank_no <= 5"""

BOXPLOT_BY_LABEL = f"""
SELECT feature, label, count(*) AS value_count,
       least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, median, q3,
       greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM {FINITE_NUMERIC_VALUES}
JOIN (SELECT feature, label, quantile_cont(x, 0.25) AS q1, median(x) AS median,
             quantile_cont(x, 0.75) AS q3
      FROM {FINITE_NUMERIC_VALUES} GROUP BY feature, label) USING (feature, label)
WHERE feature IN (SELECT feature FROM ({IV_RANKING}) WHERE rank_no <= 5)
GROUP BY feature, label, q1, median, q3"""

MERGED_CATEGORIES = f"""
SELECT feature, label, if(count(*) OVER (PARTITION BY feature, x) < 100, 'UNK', x) AS merged
FROM {filled("impressions")}"""

CATEGORICAL_IV_RANKING = f"""
SELECT *, {RANK_AND_BAND}
FROM (SELECT feature, count(*) AS group_count, sum(iv_part) AS iv
      FROM ({woe_query(MERGED_CATEGORIES, "feature", "merged")}) GROUP BY feature)"""

MERGED_CROSSES = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, a.label,
       if(count(*) OVER (PARTITION BY a.feature, b.feature, a.x, b.x) < 100, NULL, [a.x, b.x])
           AS merged
FROM {filled("impressions")} a JOIN {filled("impressions")} b USING (impression_id)
WHERE a.feature[2:]::INT < b.feature[2:]::INT"""

CATEGORY_CROSS_SCREENING = f"""
WITH singles AS ({CATEGORICAL_IV_RANKING})
SELECT feature_a, feature_b, count(*) AS group_count,
       sum(if(merged IS NULL, 0, total))::BIGINT AS covered_rows, sum(iv_part) AS iv,
       (SELECT max(s.iv) FROM singles s WHERE feature IN (feature_a, feature_b)) AS best_single_iv
FROM ({woe_query(MERGED_CROSSES, "feature_a, feature_b", "merged")}) GROUP BY feature_a, feature_b"""

PROFILE_ALERTS = f"""
WITH numbers AS ({PROFILE_NUMERIC}), categories AS ({PROFILE_CATEGORICAL}), features AS (
    SELECT *, {TOTAL_ROW_COUNT} - missing_count - coalesce(infinite_count, 0) AS value_count
    FROM (FROM numbers UNION ALL BY NAME FROM categories)
), measured (feature, alert, measure, bar) AS (
    SELECT feature, 'constant', distinct_count::DOUBLE, 0 FROM features WHERE distinct_count = 1
    UNION ALL SELECT feature, 'unique', distinct_count, 1 FROM features
    WHERE distinct_count = value_count
    UNION ALL SELECT feature, 'missing', missing_count / {TOTAL_ROW_COUNT}, 0.01 FROM features
    UNION ALL SELECT feature, 'zeros', zero_count / {TOTAL_ROW_COUNT}, 0.01 FROM numbers
    UNION ALL SELECT feature, 'skewed', abs(skewness), 20 FROM numbers
    UNION ALL SELECT feature_a, 'high_correlation', max(abs(r)), 0.7 FROM ({CORRELATION_MATRIX})
    WHERE feature_a != feature_b AND 'label' NOT IN (feature_a, feature_b) GROUP BY feature_a
    UNION ALL SELECT feature, 'high_cardinality', distinct_count, 50 FROM categories
    UNION ALL SELECT feature, 'imbalance', 1 - entropy(x) / log2(count(DISTINCT x)), 0.5
    FROM {CATEGORIES} WHERE x IS NOT NULL GROUP BY feature HAVING count(DISTINCT x) > 1
)
SELECT feature, alert, measure FROM measured WHERE measure > bar"""
