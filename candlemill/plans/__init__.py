"""Batch jobs. Each job reads tables, applies operators, writes its output and returns a result.

Every job takes ``(spark, data)``, where ``data`` is a ``Workspace`` or a snapshot directory.
Additional keyword arguments are job-specific options, which are also exposed as command-line flags.
"""
