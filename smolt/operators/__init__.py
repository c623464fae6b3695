"""DataFrame transforms that make up the survey pipelines.

Each function takes and returns DataFrames and adds no action of its own, so a
whole pipeline is one logical plan that Catalyst optimizes end to end.
"""
