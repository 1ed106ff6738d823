"""End-to-end jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds
the input tables as ``<name>.parquet``, and returns a DataFrame. Plans are
built in a UTC session so that results never depend on the caller's zone."""
