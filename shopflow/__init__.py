"""shopflow: Spark jobs for an online shop's real-time warehouse.

The package turns raw app logs, collector lines and the shop database's
change log into the tables and reports a shop dashboard needs: daily active
devices, order revenue, coupon-abuse alerts, sale detail rows and sales
search.  Every job is a DataFrame-to-DataFrame function, so the same logic
serves batch backfills and Structured Streaming micro-batches.

Layout:
    sources    declared schemas, table readers, stream readers and sinks
    functions  column expressions (trimming, masks, time parts, JSON)
    operators  the jobs themselves, one module per domain
    plans      named queries of (spark, data_dir) over the stored tables
    streaming  long-running Structured Streaming jobs with checkpoints
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
