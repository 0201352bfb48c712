"""eventide: event analytics on Spark DataFrames, for tables and streams.

Keyed and running aggregates; tumbling, sliding, session and count windows;
watermarks and late-data routing; keyed state; append, upsert and retract
outputs; lookups; file, topic, JDBC and key-value connectors; and the ad-click,
sales and order applications built from them.

Every operator is a plain function from DataFrame to DataFrame. Operators
that depend on arrival order take an explicit order column, because a
DataFrame has no order of its own.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so pandas UDFs defined here run
    on Python workers that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
