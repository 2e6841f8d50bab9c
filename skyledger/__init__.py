"""Clean, geolocate, publish and analyse weather-station readings on Apache Spark."""

__version__ = "0.1.0"
