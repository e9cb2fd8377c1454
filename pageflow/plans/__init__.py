"""The named jobs. Each is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_sql`` modules hold reference SQL for the jobs whose result SQL can state."""
