"""Weather-station archives and agro-climate analytics on Apache Spark."""

__version__ = "0.1.0"
