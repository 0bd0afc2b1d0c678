"""Set similarity and collaborative filtering over user and movie ratings, on Spark."""

__version__ = "0.1.0"
