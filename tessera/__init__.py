"""tessera: sparse matrix algebra, reproducible sampling and regularised linear
models on Spark DataFrames.

Matrices are DataFrames of coordinate entries ``(i, j, v)``, optionally carrying
grouping columns (``mat``, ``dataset``, ``step`` ...) so that many matrices are
processed by one plan. Every operator is a DataFrame-to-DataFrame function
planned by Catalyst; only model-sized state (weight vectors, a round of sampled
Gram statistics) ever reaches the Spark driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that Python workers run the
    Arrow kernels without the package being installed on the executors."""
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
