"""Ready-made queries: each takes (spark, tables_dir) and returns a DataFrame, with SQL of its result beside it."""
