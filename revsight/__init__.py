"""Review sentiment analytics on Spark.

The package scores product reviews for sentiment, evaluates the scores
against star ratings, trains text classifiers with MLlib and answers the
reporting queries of a scoring service, on batch tables and on streams.

Layout:

* ``functions`` - Column expressions (text cleaning, labels, buckets).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``sources``   - table readers, message sources and sinks.
* ``streaming`` - Structured Streaming jobs.
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Let Python workers run this package's functions without installing it:
    functions and classes shipped to executors carry their own code."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_pickle_by_value()
