"""Spark-native risk modelling for cardiovascular screening records.

The package profiles and cleans screening tables, derives model inputs,
trains and evaluates logistic-regression classifiers, and validates, scores
and explains scoring requests in batch or as a stream. Every operator is a
function of DataFrames or Columns, so the row-level work stays on the cluster.
"""

__version__ = "0.1.0"
