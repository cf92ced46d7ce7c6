"""Named jobs over the input tables, one function of (spark, data_dir) each."""
