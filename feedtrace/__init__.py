"""Feed analytics and data lineage on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, and ``sources``
provides readers and sinks. ``jobs`` and ``streaming`` combine them into restartable batch and streaming jobs,
and ``plans`` runs any of these by name against a directory of input tables.
"""

__version__ = "0.2.0"
