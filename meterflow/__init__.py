"""meterflow: a Spark-native lakehouse for monthly taxi-trip files.

Landed monthly trip files are checked against a schema contract and an
expectation suite, staged, and refined into bronze (typed), silver (valid)
and gold (modelling and reporting) tables. Every step is a DataFrame
transformation, so Catalyst plans it and the executors run it.

Layout:

* ``meterflow.contract`` - the 20-column trip contract and layer schemas.
* ``meterflow.functions`` - column expressions (casts, durations, rates).
* ``meterflow.operators`` - DataFrame-to-DataFrame operators (quality
  rules, layer transforms, ranking, sessions, graph rank, keyed items).
* ``meterflow.sources`` - table readers and writers (landed files, lake
  layers, relational staging tables).
* ``meterflow.plans`` - jobs built from the operators: layer builds,
  monthly loads, backfills, audits, reports and models.
* ``meterflow.streaming`` - Structured Streaming jobs for landed files and
  the trip message topic.
"""

__version__ = "0.1.0"
