"""autoledger: batch and streaming analytics for a vehicle distributor's dealer network.

The library turns the raw tables of a dealer network (dealers, vehicle sales, aftersales
service orders, parts stock snapshots and ERP sales-document extracts) into curated marts,
reports, data-quality results, features and models. Every job is a Spark DataFrame plan:
operators take DataFrames and column names and return DataFrames, so Catalyst can prune,
push down and plan the shuffles.
"""

__version__ = "0.1.0"
