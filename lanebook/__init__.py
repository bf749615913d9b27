"""Clean, normalise and report on vehicle-inspection records with Spark."""

__version__ = "0.1.0"
