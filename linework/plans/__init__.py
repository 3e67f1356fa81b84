"""Named queries over the landing tables, each a function of ``(spark, folder)``."""
