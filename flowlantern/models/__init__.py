"""Intrusion detectors. Every scorer adds ``score`` and ``prediction`` to its input rows."""
