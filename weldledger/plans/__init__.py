"""Named jobs over the stored register tables.

Each job is a function ``(spark, base_dir, ...)`` that reads the tables it
needs from ``base_dir`` and returns a lazy DataFrame.  Request parameters have
defaults that describe a typical request, so every job can run as it is.
"""
