"""Entry points taking ``(spark, data_dir)``; ``data_dir`` holds the five raw tables."""
