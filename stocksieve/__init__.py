"""Data quality analysis and curation of material catalogues on Apache Spark."""

__version__ = "0.1.0"
