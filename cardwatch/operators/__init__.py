"""Reusable DataFrame operators: global order, encoding, statistics, sampling, evaluation."""
