"""fxforge: exchange-rate warehouse and table operators on Spark DataFrames.

Landed JSON rate feeds become a deduplicated star schema (currency, pair and
date dimensions around a rate fact) and five reporting marts. Generic table
operators (reshaping, keys, URL and date helpers, data checks) work on any
DataFrame. Everything is expressed with the DataFrame API so that Catalyst
plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
