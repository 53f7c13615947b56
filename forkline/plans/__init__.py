"""Jobs of the form (spark, data_dir, ...) -> DataFrame over a folder of tables."""
