"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the
retail tables under ``data_dir`` and returns the job's result DataFrame."""
