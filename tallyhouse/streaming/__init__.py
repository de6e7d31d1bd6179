"""Structured Streaming jobs that update tables incrementally as feed files arrive.

Lines can arrive weeks late and must not be dropped, so a watermark could never evict state. The jobs
therefore keep their state in partitioned tables: each micro-batch is reduced by key, merged with the
matching stored rows, and published as one version of a layer. The final tables are the same
regardless of arrival order or micro-batch boundaries.
"""
