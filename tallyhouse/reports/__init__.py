"""Business reports over the warehouse.

Each report takes the warehouse tables, published or derived. Facts are pre-aggregated to the required
grain before any dimension join, and only the dimensions that appear in the report are joined.
"""
