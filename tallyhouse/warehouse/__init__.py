"""Warehouse layer: store extracts, dimensions, account history, daily facts and denormalized views."""
