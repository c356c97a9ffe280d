"""Jobs of ``(spark, data_dir)``, the shared workspace of stored stages, the checked flow,
and the SQL statements that state what many jobs return."""
