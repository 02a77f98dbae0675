"""Reports for lake consumers: rankings and trends over Gold, chart series, and row-level extracts."""
