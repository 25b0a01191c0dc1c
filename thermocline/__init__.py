"""thermocline: keyed sensor-stream analytics as composable Spark DataFrame operators.

Readings are keyed by sensor id, stamped with an event time (epoch seconds) and
ordered by arrival ``(arrived_at, seq)``. Every operator is a ``DataFrame ->
DataFrame`` function that takes its key, order, time and value columns as
arguments, so it composes with ``df.transform`` in batch and, where noted, in
Structured Streaming.

Subpackages:

* ``sources``   - readers for typed tables, landing CSV lines, text lines, topics.
* ``functions`` - column expressions (Java-compatible split, hash, number text)
                  and the user-function extension points.
* ``operators`` - projections, routing, rolling and windowed aggregates,
                  watermarks and lateness, alerts, change streams.
* ``sinks``     - file, CSV table, upsert table, key-value hash, search index, topic.
* ``streaming`` - Structured Streaming forms of the stateful operators.
* ``plans``     - ready-made jobs ``(spark, data_dir) -> DataFrame`` over the
                  standard tables.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's Python functions to executors inside the task closures.

    Python UDFs, ``mapInPandas`` functions and stateful processors defined here are
    then serialized by value, so executors need not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
