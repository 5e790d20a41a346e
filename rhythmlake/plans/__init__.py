"""Jobs and queries over a folder of stored tables (``<name>.parquet``).

Each public function takes a ``SparkSession`` and the folder, and returns a
lazy DataFrame; functions that store results write idempotently.
"""
