"""Fantasy-football feeds, tables and squad selection for any number of leagues, on Apache Spark."""

__version__ = "0.1.0"
