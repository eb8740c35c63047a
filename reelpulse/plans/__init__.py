"""Runnable jobs of (spark, data_dir) and SQL statements restating them."""
