"""Input data sources and lake storage."""
