"""Analyses that need row-level jobs, samples or feed lines, and therefore read the store and feeds directly."""
