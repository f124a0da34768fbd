"""End-to-end jobs. Each takes a SparkSession and a raw data directory and returns its result.

Jobs that write tables also accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
