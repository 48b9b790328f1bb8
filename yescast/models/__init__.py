"""Boosted-tree models: inputs, training, validation, hyperparameter search, storage and inference."""
