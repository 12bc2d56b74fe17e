"""quarrylake: Spark-native analytics for mining operations data.

Loads production logs, equipment sensor readings and weather into versioned
staging, resolves the current version of every record, derives daily and
monthly measures of output, quality, equipment utilization and rain, forecasts
production per series in parallel and checks the results with data rules.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
