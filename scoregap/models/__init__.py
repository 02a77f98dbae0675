"""Statistical models of exam scores.

Spark aggregates candidate records into sufficient statistics, such as counts and means per combination of labels.
Only these aggregates, whose size is independent of the number of candidates, are passed to NumPy.
"""
