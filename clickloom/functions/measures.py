"""SQL formulas and strength bands shared by data profiling and model metrics."""

from __future__ import annotations

from clickloom.functions.literals import double

# Keeps weight of evidence finite for a group without clicks or without non-clicks.
WOE_EPSILON = double(1e-10)

# A probability above this threshold predicts a click.
CLICK_THRESHOLD = 0.5

# Upper bound on the log loss of a single row.
LOSS_CAP = 100


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two counts as a percentage, rounded half-even to 2 decimals.

    Rounding uses integer arithmetic, as a floating-point quotient can fall on either side of a tie.
    """
    divisor = f"nullif({denominator}, 0)"
    hundredths = f"((10000L * {numerator}) div {divisor})"
    twice_remainder = f"2 * ((10000L * {numerator}) % {divisor})"
    return f"(({hundredths} + int({twice_remainder} + {hundredths} % 2 > {divisor})) / 100D)"


def class_share(count: str, total: str) -> str:
    return f"(({count}) / ({total} + {WOE_EPSILON}))"


def weight_of_evidence(good_share: str, bad_share: str) -> str:
    return f"ln(({good_share} + {WOE_EPSILON}) / ({bad_share} + {WOE_EPSILON}))"


def information_value_term(good_share: str, bad_share: str) -> str:
    return (
        f"(({good_share} - {bad_share}) * {weight_of_evidence(good_share, bad_share)})"
    )


def information_band(iv: str) -> str:
    return f"""CASE WHEN {iv} < 0.02 THEN 'none' WHEN {iv} < 0.1 THEN 'weak'
                    WHEN {iv} <= 0.3 THEN 'moderate' ELSE 'strong' END"""


def correlation_strength(r: str) -> str:
    return f"""CASE WHEN abs({r}) > 0.8 THEN 'Very Strong' WHEN abs({r}) > 0.6 THEN 'Strong'
                    WHEN abs({r}) > 0.4 THEN 'Moderate' WHEN abs({r}) > 0.2 THEN 'Weak'
                    WHEN abs({r}) > 0 THEN 'Very Weak' END"""


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def is_probability(score: str) -> str:
    return f"({score} >= 0 AND {score} <= 1)"


def predicts_click(score: str) -> str:
    return f"({score} > {CLICK_THRESHOLD})"


def capped_negative_log(probability: str) -> str:
    """Return SQL for a capped -ln(probability). ln(0) is null in Spark, so ``least`` gives the cap."""
    return f"least(0 - ln({probability}), {LOSS_CAP}D)"


def log_loss(score: str, label: str) -> str:
    return capped_negative_log(f"if({label} = 1, {score}, 1 - {score})")
