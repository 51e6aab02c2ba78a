"""wideml: classification experiments on wide tables, run on Spark.

The library loads and validates raw connection records and survey responses,
splits them reproducibly by key, ranks features, fits classifiers (naive
Bayes, logistic regression, decision trees, random forests), and reports
accuracy and ROC AUC across seeds, targets and penalties. Every function takes
DataFrames (or paths) and returns DataFrames; only model parameters, small
statistics and metric rows ever reach the Spark driver.

Sub-packages:

* ``sources``   -- readers, validation and quarantine, CSV reports.
* ``functions`` -- column expressions: strict number parsing, hash splits.
* ``operators`` -- statistics and models: label index, naive Bayes, batched
  logistic regression, correlation, chi-square, PCA, AUC, metrics.
* ``plans``     -- the experiments: holdouts, sweeps, rankings, profiles.
* ``streaming`` -- Structured Streaming versions of validation, counting and
  scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
