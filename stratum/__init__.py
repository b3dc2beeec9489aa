"""Layered sales lakehouse on Spark.

Source tables move through four layers (landing, bronze, silver, gold) in full or
incremental mode.  Silver applies one declarative cleansing rule per table; gold
builds seven sales marts.  Lake tables can be upserted, versioned, diffed and
widened, and JSON order files can be streamed into a sink table.  Everything is
expressed with Spark DataFrames, SQL and Structured Streaming over Parquet.
"""

__version__ = "0.1.0"
