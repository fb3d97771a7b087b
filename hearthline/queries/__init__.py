"""Predefined queries over the plant's tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet table per name. Queries that also write reports use a new folder
under ``spark.checkpoint.dir``; call the job in ``plans`` directly to choose the output location.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries that SQL can
express. The tests compare the two.
"""
