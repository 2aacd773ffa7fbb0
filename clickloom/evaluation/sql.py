"""Independent DuckDB SQL reference implementations of the evaluation queries, used in tests."""

from clickloom.features.sql import filled

# Check NaN explicitly: DuckDB skips a range filter when a file's min/max statistics satisfy it,
# and those statistics ignore NaN.
IS_VALID_SCORE = "(score BETWEEN 0 AND 1 AND NOT isnan(score))"


def labelled(table_name: str) -> str:
    return f"(FROM {table_name} JOIN impressions USING (impression_id) WHERE {IS_VALID_SCORE})"


def loss(score_col: str) -> str:
    return f"least(-ln(greatest(if(label = 1, {score_col}, 1 - {score_col}), 1e-300)), 100)"


def quality(scored_sql: str, group_cols: str) -> str:
    """Build SQL for per-group evaluation metrics, deriving AUC from the rank sum of positives."""
    return f"""(
    SELECT {group_cols}, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives, avg(label) AS click_rate,
           avg(score) AS mean_score, avg(((score > 0.5) = (label = 1))::INT) AS accuracy,
           avg({loss("score")}) AS log_loss,
           (sum(label * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT {group_cols}, label, score,
                 rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                     + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
          FROM {scored_sql})
    GROUP BY {group_cols})"""


SERVED_SCORES = labelled("score_log")

MODEL_ACCURACY = f"""
SELECT model_name, count(*) FILTER (score > 0.5 AND label = 1) AS true_pos,
       count(*) FILTER (score > 0.5 AND label = 0) AS false_pos,
       count(*) FILTER (score <= 0.5 AND label = 1) AS false_neg,
       count(*) FILTER (score <= 0.5 AND label = 0) AS true_neg,
       (true_pos + true_neg) / count(*) AS accuracy,
       avg(label) FILTER (score > 0.5) AS precision_rate,
       avg((score > 0.5)::INT) FILTER (label = 1) AS recall_rate
FROM {SERVED_SCORES} GROUP BY model_name"""

MODEL_AUC = f"SELECT model_name, positives, negatives, auc FROM {quality(SERVED_SCORES, 'model_name')}"

MODEL_LOG_LOSS = f"""
SELECT model_name, count(*) AS row_count, avg(label) AS click_rate,
       avg({loss("score")}) AS log_loss, avg({loss("rate")}) AS baseline_log_loss
FROM (SELECT *, avg(label) OVER (PARTITION BY model_name) AS rate FROM {SERVED_SCORES}) GROUP BY 1"""

THRESHOLD_METRICS = f"""(
SELECT model_name, score, label, (sum(label) OVER higher)::BIGINT AS true_pos,
       (sum(1 - label) OVER higher)::BIGINT AS false_pos, avg(label) OVER higher AS precision_rate,
       sum(label) OVER higher / nullif(sum(label) OVER whole, 0) AS recall_rate,
       sum(1 - label) OVER higher / nullif(sum(1 - label) OVER whole, 0) AS false_pos_rate
FROM {SERVED_SCORES}
WINDOW whole AS (PARTITION BY model_name),
       higher AS (PARTITION BY model_name ORDER BY score DESC))"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT * EXCLUDE (label) RENAME (score AS threshold) FROM {THRESHOLD_METRICS}"""

AVERAGE_PRECISION = f"""
SELECT model_name, count(*) AS row_count, count(*) FILTER (label = 1) AS positives,
       avg(precision_rate) FILTER (label = 1) AS average_precision
FROM {THRESHOLD_METRICS} GROUP BY model_name"""

CALIBRATION_DECILES = f"""
SELECT model_name, decile, count(*) AS row_count, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, count(*) FILTER (label = 1) AS click_count,
       avg(label) AS click_rate
FROM (SELECT *, (10 * (rank() OVER (PARTITION BY model_name ORDER BY score) - 1)
                 // count(*) OVER (PARTITION BY model_name))::INT AS decile FROM {SERVED_SCORES})
GROUP BY model_name, decile"""

SCOPED_SCORES = f"""(SELECT *, unnest(['group', 'all']) AS scope,
                     unnest([coalesce(c1, 'UNK'), 'ALL']) AS subgroup FROM {SERVED_SCORES})"""

SUBGROUP_METRICS = f"""
SELECT * EXCLUDE (positives, negatives) FROM {quality(SCOPED_SCORES, "model_name, scope, subgroup")}"""

WEAKEST_SUBGROUPS = f"""
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY auc, feature, x))::INT AS rank_no,
       feature, x AS category, row_count, positives, auc
FROM {quality(filled(SERVED_SCORES), "model_name, feature, x")}
WHERE row_count >= 100 AND auc IS NOT NULL QUALIFY rank_no <= 10"""

EPOCH_VALIDATION_HISTORY = f"""
SELECT run_name, epoch_no, row_count AS val_rows, log_loss AS val_loss, auc AS val_auc,
       accuracy AS val_accuracy,
       coalesce(max(auc) OVER (PARTITION BY run_name ORDER BY epoch_no), 0) AS best_auc_so_far,
       auc IS NOT NULL AND epoch_no = first(epoch_no)
           OVER (PARTITION BY run_name ORDER BY auc DESC NULLS LAST, epoch_no) AS is_best
FROM {quality(labelled("epoch_scores"), "run_name, epoch_no")}"""

PREDICTION_STATS = f"""
SELECT model_name, count(usable) AS valid_count, count(*) - count(usable) AS invalid_count,
       avg(usable) AS mean_score, min(usable) AS min_score, max(usable) AS max_score,
       count(*) FILTER (usable > 0.5) AS predicted_clicks
FROM (SELECT model_name, if({IS_VALID_SCORE}, score, NULL) AS usable FROM score_log)
GROUP BY model_name"""
