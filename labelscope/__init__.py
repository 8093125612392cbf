"""labelscope: binary-classification feature work on Spark DataFrames.

The package turns raw records (quoted CSV posts, incident exports, recipe
baskets, LibSVM text, stored classifier scores) into labelled feature tables,
screens features with the tie-aware Wilcoxon-Mann-Whitney statistic, fits
linear, quadratic, neural-network and topic models, and evaluates classifiers
with confusion counts, ROC curves, cross-entropy and pooled cross-validation.

Layout:

* ``sources``   -- readers and writers (LibSVM text, CSV exports, dense text).
* ``functions`` -- column expressions (strict dates, text lengths, cyclic
  encodings, linear scores).
* ``operators`` -- DataFrame -> DataFrame building blocks (prefix sums, rank
  statistics, ROC, statistics, dictionaries, models, validation).
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- incremental and Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
