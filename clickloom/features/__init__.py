"""Transformations from raw features to model inputs."""
