"""Jobs that build, persist and update the Bronze, Silver and Gold layers.

`steps` and `runs` work with any DataFrames and any lake. The other modules apply them to a directory of input
tables: each of their jobs takes `(spark, data_dir)`, plus a `base` directory if its output should be persisted.
"""
