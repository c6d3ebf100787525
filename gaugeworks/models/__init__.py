"""Regression models: scaling, fitting, evaluation, the model registry and scoring."""
