"""Detection models trained on traffic data or on analyst-labeled IP addresses.

A *labels* table has one row per `ip`, with `is_bot` (null if undecided) and `holdout`, which
marks labels that are reserved for evaluation and must be excluded from training.
"""
