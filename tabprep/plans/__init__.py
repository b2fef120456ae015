"""End-to-end jobs per dataset.  Each public job takes ``(spark, data_dir)``
and returns a DataFrame; the dataset's own constants live here."""
