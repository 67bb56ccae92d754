"""Jobs of (spark, data_dir) that read the input tables of one folder and run an operator chain."""
