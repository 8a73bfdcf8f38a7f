"""reelwork: data work on chunked binary media and decoder event tables, as Spark jobs."""

__version__ = "0.1.0"
