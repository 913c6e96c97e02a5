"""Credit-risk data preparation, model training and lending decisions on Apache Spark."""

__version__ = "0.1.0"
