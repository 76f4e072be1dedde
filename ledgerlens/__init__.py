"""ledgerlens: card-banking load, cleaning, integrity and analytics jobs on Apache Spark.

The package is organised by role:

* ``functions``  column expressions (cleaning rules, status normalisation)
* ``sources``    extract schemas, readers, sinks and the run workspace
* ``operators``  DataFrame-in, DataFrame-out business logic
* ``plans``      jobs that read a data folder, compose operators and publish results
* ``streaming``  Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
