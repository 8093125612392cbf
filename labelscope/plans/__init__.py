"""The named jobs, one function of (spark, data_dir) each, grouped by the
table they start from: model_scores, vectors, posts, incidents, baskets."""
