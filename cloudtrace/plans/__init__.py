"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` (plus options) and returns a DataFrame."""
