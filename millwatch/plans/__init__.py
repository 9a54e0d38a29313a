"""Built-in jobs that run on a plant's data directory.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. ``data_dir`` is a path,
or a :class:`~millwatch.sources.tables.PlantData` that reads models or history from the output of other jobs.
"""
