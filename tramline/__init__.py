"""tramline: change-data-capture analytics on Spark.

The library keeps live vehicle positions current from a database change
stream: it reads landed feed polls and change topics, classifies and decodes
change envelopes, merges them into partitioned current-state tables in batch
or with checkpointed Structured Streaming jobs, and serves the state to SQL,
monitoring and dashboards.  Everything is expressed with the DataFrame, SQL
and Structured Streaming APIs; functions take DataFrames or paths and return
DataFrames so that Catalyst plans the whole job.
"""

from tramline.spec import BUS_STATUS, TableSpec, WireColumn

__all__ = ["BUS_STATUS", "TableSpec", "WireColumn"]
