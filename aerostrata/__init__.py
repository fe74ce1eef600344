"""A bronze, silver and gold warehouse for airline bookings, built from PySpark jobs."""

__version__ = "0.1.0"
