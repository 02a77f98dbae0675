"""Spark jobs that process raw exam results through Bronze, Silver and Gold layers and measure score gaps."""
