"""Tallyhouse: a Spark data platform for a compute rental service.

Feeds are loaded into an operational store, the store is rolled up into a warehouse, and views,
reports, checks, streams and models are served from the two. ``tallyhouse.plans`` contains the entry
points for scheduled runs; see the README for an overview of the other packages.
"""

__version__ = "0.1.0"
