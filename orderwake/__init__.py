"""Change-data-capture for order events on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` reads and writes topics and tables, ``streaming`` and ``jobs`` run operators against
stored data, and ``plans`` wires all of them to a directory of exported tables. ``llm`` is a standalone
subpackage that prepares training data.
"""
