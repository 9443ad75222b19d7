"""Jobs over a lake folder: each takes ``(spark, source_dir)``, reads the
tables with their declared schemas and returns the result DataFrame."""
