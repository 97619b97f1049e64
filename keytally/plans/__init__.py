"""Named jobs over stored tables, each a function of ``(spark, tables_dir)``."""
