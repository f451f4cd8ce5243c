"""Evaluation metrics for DataFrames with ``label``, ``score`` and ``prediction`` columns."""
