"""Hold and release account-keyed transactions on Spark, based on a control flag."""

__version__ = "0.1.0"
