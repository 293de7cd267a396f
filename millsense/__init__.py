"""millsense: Spark-native analytics for milling-machine telemetry.

The package audits and profiles sensor tables, derives physical features,
makes exact seeded stratified splits, trains and compares failure
classifiers, fits and applies a distributed Isolation Forest, evaluates
logged predictions, and scores incoming readings with a failure
probability, a risk tier, an outlier flag and a written diagnosis.

Every job is a DataFrame transformation or a ``pyspark.ml`` stage, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - readers and writers: telemetry, scoring requests, saved
  models, reports.
* ``functions`` - column expressions: physical features, rounding,
  business rules.
* ``operators`` - DataFrame -> DataFrame building blocks (audit, profile,
  split, metrics, forests, explanations).
* ``plans``     - end-to-end jobs over a folder of tables, one function per
  named query.
* ``streaming`` - Structured Streaming versions of the scoring and quality
  jobs.
"""

__version__ = "0.1.0"
