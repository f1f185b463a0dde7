"""Find IDs that belong to one entity in large master-data tables, on Spark.

The package groups master records by configurable matching rules, merges
groups that share an ID into clusters with distributed connected components,
draws samples that keep groups or clusters whole, and exposes the
property-graph operators underneath.  Everything is expressed with the
DataFrame API so that Catalyst plans it and Spark distributes it.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
