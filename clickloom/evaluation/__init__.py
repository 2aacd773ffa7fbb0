"""Evaluation of predicted click probabilities against labels."""
