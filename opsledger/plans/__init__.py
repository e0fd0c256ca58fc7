"""The jobs, one module per domain. Each job is a ``DataFrame -> DataFrame``
transform; the ``*_job(spark, tables_dir)`` functions read the stored tables
below ``tables_dir`` and apply it."""
