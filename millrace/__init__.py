"""Manufacturing analytics on Spark: labor, routing, purchasing and bill-of-materials jobs."""

__version__ = "0.1.0"
