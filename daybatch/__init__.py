"""daybatch: daily batch loading and shaping of warehouse tables on Spark.

The library reads source tables (databases, landed files), stamps audit columns
and a business-date partition, conforms rows to the target schema and writes
partitioned columnar tables that can be re-run or backfilled without duplicates.
Declarative mapping specs then turn raw tables into curated ones.  Everything is
expressed with the DataFrame and Spark SQL APIs so Catalyst plans the work.
"""

__version__ = "0.1.0"
