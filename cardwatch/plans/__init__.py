"""Composed pipelines over the card tables: labeling, cleaning, features, reports, training."""
