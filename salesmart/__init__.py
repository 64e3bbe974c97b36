"""salesmart: ERP sales extracts to a sales star schema and its reports, on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
versioned storage, CSV), ``operators`` (typing, joins, cleaning, keys,
dimensions, quality checks), ``plans`` (star build, reports, validation,
incremental maintenance) and ``streaming`` (Structured Streaming jobs).
``salesmart.jobs`` has one ``(spark, source_dir)`` function per query.
"""
