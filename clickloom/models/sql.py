"""Independent DuckDB SQL reference implementations of the scoring queries, used in tests."""

from clickloom.evaluation.sql import quality
from clickloom.features.sql import feature_names_sql, apply_saved_preprocessor_sql
from clickloom.layout import IMPRESSIONS
from clickloom.sources.sql import INGEST_TEST_LINES


def linear_scores(table: str) -> str:
    return f"""
    SELECT impression_id, 1 / (1 + exp(
               - (SELECT coefficient FROM linear_terms WHERE term = 'intercept')
               - sum(coefficient * (if(feature LIKE 'c%', coalesce(code_out, -1), input) - center)
                     / spread ORDER BY feature))) AS probability
    FROM {apply_saved_preprocessor_sql(table, "linear")} JOIN linear_terms t ON t.term = feature
    LEFT JOIN linear_codes c ON c.term = feature AND code_in = input GROUP BY impression_id"""


def tensor(name: str) -> str:
    return f"(SELECT weights::DOUBLE[] FROM net_weights WHERE tensor_name = '{name}')"


def network_inputs(table: str) -> str:
    return f"""
    SELECT impression_id, list(input ORDER BY place) AS v FROM {apply_saved_preprocessor_sql(table, "network")}
    JOIN {feature_names_sql(IMPRESSIONS.features)} USING (feature) GROUP BY impression_id"""


def dense_layer(
    input_sql: str, name: str, activation: str = "z", norm_layer: str = ""
) -> str:
    """Build SQL for a dense layer on vectors ``v``, applying ``activation`` to each unit's ``z``."""
    norm_columns = ", ".join(
        f"{tensor(f'{norm_layer}.{param}')}[unit + 1] AS norm_{param}"
        for param in ("mean", "var", "weight", "bias")
    )
    return f"""
    SELECT impression_id, list({activation} ORDER BY unit) AS v
    FROM (SELECT * EXCLUDE (v, w), list_dot_product(v, w) + bias AS z
          FROM ({input_sql}),
               (SELECT unit, weights[unit * dims[2] + 1:(unit + 1) * dims[2]]::DOUBLE[] AS w,
                       {tensor(f"{name}.bias")}[unit + 1] AS bias, {norm_columns}
                FROM (SELECT *, unnest(range(dims[1])) AS unit FROM net_weights
                      WHERE tensor_name = '{name}.weight')))
    GROUP BY impression_id"""


RELU = "greatest(z, 0)"
RELU_BATCH_NORM = (
    f"({RELU} - norm_mean) / sqrt(norm_var + 1e-5) * norm_weight + norm_bias"
)
FM_INTERACTION = """(list_sum([list_sum([v[16 * f + d + 1] FOR f IN range(39)]) ** 2 FOR d IN range(16)])
               - list_dot_product(v, v)) / 2"""


def mlp_scores(table: str) -> str:
    hidden = dense_layer(
        dense_layer(network_inputs(table), "mlp.dense1", RELU), "mlp.dense2", RELU
    )
    return f"""SELECT impression_id, 1 / (1 + exp(-v[1])) AS probability
               FROM ({dense_layer(hidden, "mlp.out")})"""


def deepfm_scores(table: str) -> str:
    hidden = "FROM embedded"
    for layer in (1, 2, 3):
        hidden = dense_layer(
            hidden, f"deepfm.dense{layer}", RELU_BATCH_NORM, f"deepfm.norm{layer}"
        )
    joined = f"""SELECT impression_id, list_prepend(fm, v) AS v FROM ({hidden})
                 JOIN (SELECT impression_id, {FM_INTERACTION} AS fm FROM embedded)
                     USING (impression_id)"""
    return f"""
    WITH embedded AS MATERIALIZED ({dense_layer(network_inputs(table), "deepfm.embed")})
    SELECT impression_id, 1 / (1 + exp(-v[1])) AS probability
    FROM ({dense_layer(joined, "deepfm.out")})"""


SCORE_LINEAR_MODEL = f"""
SELECT *, (probability > 0.5)::INT AS predicted_label
FROM ({linear_scores("unlabelled_impressions")})"""

SCORE_TEST_LINES = f"""
WITH typed AS MATERIALIZED (SELECT line_id AS impression_id, * FROM ({INGEST_TEST_LINES}))
SELECT impression_id AS line_id, probability, (probability > 0.5)::INT AS predicted_label
FROM ({linear_scores("typed")})"""

SCORE_MLP = mlp_scores("unlabelled_impressions")

SCORE_DEEPFM = deepfm_scores("unlabelled_impressions")

FM_SECOND_ORDER = f"""
SELECT *, fm_term * {tensor("deepfm.out.weight")}[1] AS log_odds_part
FROM (SELECT impression_id, {FM_INTERACTION} AS fm_term
      FROM ({dense_layer(network_inputs("unlabelled_impressions"), "deepfm.embed")}))"""

ALL_SCORES = f"""(
SELECT model_name, probability AS score, label
FROM (SELECT 'linear' AS model_name, * FROM ({linear_scores("impressions")})
      UNION ALL SELECT 'mlp', * FROM ({mlp_scores("impressions")})
      UNION ALL SELECT 'deepfm', * FROM ({deepfm_scores("impressions")}))
JOIN impressions USING (impression_id))"""

EVALUATE_SAVED_MODELS = f"""
SELECT * EXCLUDE (positives, negatives) FROM {quality(ALL_SCORES, "model_name")}"""
