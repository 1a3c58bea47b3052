"""canopy: train, score and monitor cover-type classifiers on Spark.

The package is organised by role:

* ``sources``    reading labelled tables, CSV exports and keyed message topics
* ``functions``  column expressions shared by batch and streaming code
* ``operators``  DataFrame -> DataFrame building blocks (splits, scaling,
                 profiling, message decoding, tree scoring, boosting, metrics)
* ``streaming``  Structured Streaming stages (standardise, score, monitor)
* ``plans``      end-to-end jobs over a folder of tables, one per report
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
