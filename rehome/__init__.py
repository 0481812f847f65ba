"""Migrate a versioned content site to a new schema with Apache Spark.

Every job is a function that takes ``(spark, source, ...)`` and returns a DataFrame. See the README for the full list.
"""

from rehome.config import Field, MigrationConfig

__all__ = ["Field", "MigrationConfig"]
