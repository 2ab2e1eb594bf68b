"""Named jobs, one module per data domain; each job takes (spark, data_dir) and returns a DataFrame."""
