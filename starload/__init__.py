"""starload: star-schema warehouse loading as composable Spark DataFrame jobs.

Config-driven staging copies, type-1 dimensions with stable dense surrogate
keys, a generated calendar dimension, a fully reloaded sales fact with exact
decimal totals, constraint checks that run as distributed jobs, and a run log
maintained from start and end calls.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
