"""DataFrame building blocks: running totals, rank statistics, ROC curves,
classifier metrics, feature statistics, skew-aware joins, models and
validation splits."""
