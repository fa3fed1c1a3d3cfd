"""Ready-made jobs over the raw tables, one function of (spark, base_dir) each."""
