"""Weather and climate analytics on Apache Spark.

* ``functions``: column expressions.
* ``operators``: DataFrame transformations.
* ``models``: forecasting, clustering and scoring models.
* ``sources``: input tables, the layered store and the document archive.
* ``plans``: idempotent batch jobs that update a store.
* ``streaming``: Structured Streaming jobs on the same store.
* ``queries``: predefined queries that run the above on a directory of input tables.
"""

__version__ = "0.2.0"
