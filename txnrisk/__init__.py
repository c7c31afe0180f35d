"""Customer risk scoring on Spark.

The package turns raw payment transactions into customer risk scores. It
profiles transaction tables, builds recency / frequency / monetary (RFM)
features, derives a proxy risk label by clustering customers, prepares model
features, trains and evaluates classifiers, and scores records in batch or as a
stream. Everything runs as Spark DataFrame, MLlib or Structured Streaming jobs.

Layout:

- ``sources``: readers and writers (tables, raw CSV drops, JSON requests,
  model and run-record storage).
- ``functions``: column expressions (UTC calendar parts, scores, parsing).
- ``operators``: ``DataFrame -> DataFrame`` building blocks and MLlib stages.
- ``plans``: the jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: the continuous versions of ingest, scoring and aggregates.
"""

__version__ = "0.1.0"
