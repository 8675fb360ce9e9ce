"""Property-sales ledger on Spark.

Cleans and validates form submissions, generates instalment plans, allocates
receipts first-in-first-out, moves bookings, agreements and units through their
lifecycle, audits table integrity and builds the reporting datasets, all as
DataFrame jobs over Parquet tables and Structured Streaming queries.
"""

__all__ = ["Ledger", "load_ledger"]

from landledger.sources.tables import Ledger, load_ledger
