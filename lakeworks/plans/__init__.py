"""Ready-made jobs: each takes (spark, base_dir) and returns a DataFrame."""
