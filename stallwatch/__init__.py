"""Query-timeout monitoring for a fleet of database servers, built on Apache Spark."""

__version__ = "0.1.0"
