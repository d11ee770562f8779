"""Build song lyrics corpora and classify songs by genre with Spark."""

__version__ = "0.1.0"
