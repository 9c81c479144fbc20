"""Trainable models and hyperparameter search."""
