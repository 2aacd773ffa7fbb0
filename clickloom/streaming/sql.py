"""DuckDB reference SQL for testing the streaming jobs' results once all input is processed."""

from clickloom.evaluation.sql import SERVED_SCORES, IS_VALID_SCORE, loss
from clickloom.features.sql import NUMERIC_VALUES, filled
from clickloom.models.sql import linear_scores
from clickloom.sources.sql import (
    CATEGORICAL,
    INGEST_TRAIN_LINES,
    NUMERIC,
    expand_template,
    number,
    split_lines,
)

STREAM_INGEST_LINES = f"""
SELECT file_name, count(label) AS loaded_lines, count(*) FILTER (label = 1) AS click_lines,
       ({expand_template(NUMERIC + CATEGORICAL, "count(label) - count(@)", " + ")}) AS null_cells,
       count(*) - count(label) AS rejected_lines
FROM (SELECT line_id, file_name FROM ({split_lines("train")}) WHERE fate != 'blank')
LEFT JOIN ({INGEST_TRAIN_LINES}) USING (line_id) GROUP BY file_name"""

STREAM_SCORE_REQUESTS = f"""
WITH requests AS MATERIALIZED (
    SELECT request_id AS impression_id, requested_at, json_type(doc) = 'OBJECT' AS readable,
           {expand_template(NUMERIC, number("(doc ->> '@')") + " AS @")},
           {expand_template(CATEGORICAL, "doc ->> '@' AS @")}
    FROM (SELECT DISTINCT request_id, requested_at, try_cast(payload AS JSON) AS doc
          FROM score_requests)
)
SELECT impression_id AS request_id, requested_at, if(readable, 'scored', 'rejected') AS status,
       if(readable, probability, NULL) AS probability
FROM requests JOIN ({linear_scores("requests")}) USING (impression_id)"""

STREAM_VOCABULARY = f"""
SELECT feature, x AS category, count(*) AS freq, count(*) FILTER (label = 1) AS click_count,
       if(x = 'UNK', -1,
          row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x) - 1)::INT AS code
FROM {filled("impressions")} GROUP BY feature, x HAVING count(*) >= 100"""

STREAM_NUMERIC_PROFILE = f"""
SELECT feature, label, count(*) AS row_count, count(*) FILTER (x IS NULL OR isnan(x)) missing_count,
       count(v) AS value_count, favg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
       max(v) AS maximum
FROM (SELECT *, if(isfinite(x), x, NULL) AS v FROM {NUMERIC_VALUES}) GROUP BY feature, label"""

STREAM_HOURLY_MODEL_QUALITY = f"""
SELECT model_name, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
       count(*) AS row_count, avg(score) AS mean_score, min(score) AS min_score,
       max(score) AS max_score, avg(label) AS click_rate,
       avg(((score > 0.5) = (label = 1))::INT) AS accuracy, avg({loss("score")}) AS log_loss
FROM {SERVED_SCORES} GROUP BY 1, 2"""

STREAM_LATEST_SCORES = f"""
SELECT impression_id, model_name, score, scored_at FROM score_log WHERE {IS_VALID_SCORE}
QUALIFY row_number()
    OVER (PARTITION BY impression_id, model_name ORDER BY scored_at DESC, score DESC) = 1"""
