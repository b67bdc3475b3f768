"""Ready-made jobs. Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns
the result DataFrame. Reference SQL constants (DuckDB dialect, over views named like the tables) sit beside the
jobs they describe and are used by the tests."""
