"""End-to-end jobs. Each job takes ``(spark, data_dir)``, reads the capture tables of that
folder and returns its result as a DataFrame."""
