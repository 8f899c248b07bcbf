"""Turns messy tabular extracts into a model-ready feature table with one row per entity.

``functions`` and ``operators`` are general-purpose building blocks, and ``sources`` handles I/O. ``plans`` and
``streaming`` compose them into the jobs for care-facility data.
"""
