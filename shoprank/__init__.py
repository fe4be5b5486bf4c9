"""shoprank: an e-commerce recommender built on Spark DataFrames.

From a click log, an item-property history and a category tree it profiles and
cleans the data, builds features and time-based splits, computes popular and
similar items, trains and applies a ranking model, blends offline lists with
each visitor's recent activity (in batch or as a stream) and measures
precision, recall, coverage and novelty.

Layout:
  sources/    declared schemas, readers, table publishing, CSV/JSON exchange
  functions/  column expressions shared by the operators
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs over a folder of raw tables, one per report
  streaming/  Structured Streaming jobs over landing files
"""

__version__ = "0.1.0"
