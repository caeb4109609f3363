"""Scoring and forecasting models. Features are built with Spark aggregations, and models are trained with MLlib."""
