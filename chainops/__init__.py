"""chainops: Spark jobs for the operational data of a chain of stores.

Sales reports, order pricing and settlement, store-to-head-office event sync,
stock mirroring and drift, catalog upkeep and shift rosters, written as
DataFrame plans over whole tables and streams.

Layout:
    sources/    table schemas, readers, stream sources and CSV sinks
    functions/  column expressions shared by the operators (text, JSON, time)
    operators/  table-in, table-out operators (the reusable building blocks)
    plans/      the named reports and jobs, wired to tables in one folder
    streaming/  Structured Streaming jobs with checkpointed state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
