"""arealens: facility population per resident against area vulnerability indicators, on Spark.

The library loads per-region area and facility deliveries, totals usable
facility population per county, joins it to area records by normalised name,
and derives rates, ranked reports, a recomputed vulnerability index,
correlations, boosted-tree feature importances and principal components.
"""

__version__ = "0.1.0"
