"""Named queries. Each is a function of ``(spark, data_dir)`` that returns one DataFrame.

Queries whose jobs write output use a temporary directory in the shared workspace. To keep the
output, run the job directly with your own output directory.
"""
