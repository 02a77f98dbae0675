"""DataFrame transformations that define each medallion layer. `scoregap.plans` writes the results."""
