"""adtide: advertising extract processing on Spark.

Decodes stored API pages into typed account, campaign, ad set, ad and daily report
tables, validates and deduplicates them, computes the 22 daily delivery, playback,
conversion and cost metrics from ad event logs, and loads the results.
"""

__version__ = "0.1.0"
