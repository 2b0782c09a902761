"""Jobs that apply the library to the tables of a wallet service.

Each job takes a SparkSession and a data directory and returns a DataFrame. It writes to a new
directory under ``spark.checkpoint.dir``, never to its input. Where the result can be expressed in
plain SQL, a DuckDB reference query follows the job, and the tests compare the two.
"""
