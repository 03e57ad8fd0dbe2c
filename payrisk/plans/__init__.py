"""Whole jobs over a folder of input tables.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; tables
are read as ``{data_dir}/{name}.parquet``. Jobs that write output put it below
the session's shared folder (see ``payrisk.session``) unless given a path.
"""
