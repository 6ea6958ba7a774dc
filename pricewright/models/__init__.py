"""Spark jobs that fit, tune, store, score and explain models, for all series at once."""
