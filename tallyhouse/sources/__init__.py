"""Readers and writers for data folders, CSV feeds and published layers."""
