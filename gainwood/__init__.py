"""gainwood: gain-ratio decision trees and table profiling on Spark DataFrames.

Every step is a DataFrame operation: exact quartile binning, hash-seeded
train/test splits, entropy and gain-ratio statistics from one shared count
table, multiway trees grown one level per pass, random-subspace forests,
table scoring by joins against the node table, and confusion metrics.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
