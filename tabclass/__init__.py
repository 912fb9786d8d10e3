"""tabclass: tabular classification on Spark DataFrames.

Profile and clean tables, encode and scale features, make repeatable splits and
folds, train logistic, discriminant, kernel-approximated SVM, tree and
gradient-descent models, and evaluate them with confusion counts, exact ROC and
precision-recall curves, cross-validation and grid search.  Every step is a
Spark DataFrame or MLlib job; only model-sized state reaches the driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Vectorised UDF bodies call helpers from this package; pickling them by value
    means executors need not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
