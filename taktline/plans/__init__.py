"""Named queries and jobs over a directory of plant tables.

A query takes ``(spark, source, settings)`` and publishes no output. A job takes
``(spark, source, output, settings)``, writes tables or reports under ``output`` and returns its
main result. If ``output`` is omitted, a job uses a new directory under ``spark.checkpoint.dir``.
"""
