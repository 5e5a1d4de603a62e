"""Section classifiers on MLlib: pipelines, folds, tuning and model storage."""
