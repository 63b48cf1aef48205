"""tidemark: a Spark-native daily equity-price warehouse.

The package turns landed JSON price feeds into a typed, deduplicated raw
table, builds staging, enriched, fact and dimension models from it, keeps a
type-2 history of stock attributes, and runs data-quality checks, resumable
ingests, loads and backfills -- all as DataFrame plans.
"""

__version__ = "0.1.0"
