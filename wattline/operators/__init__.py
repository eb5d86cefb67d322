"""DataFrame -> DataFrame analytics over meter readings.

``r`` in the signatures is a readings DataFrame with at least ``lcl_id``,
``reading_datetime`` and ``kwh``.  Thresholds are keyword arguments whose
defaults are the production settings.
"""
