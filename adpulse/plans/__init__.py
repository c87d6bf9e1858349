"""Jobs of the form ``job(spark, tables_dir) -> DataFrame`` over a folder of input tables."""
