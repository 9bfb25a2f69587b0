"""tillroll: retail invoice-line analytics as Spark DataFrame jobs.

Modules:
    functions  -- column expressions shared by every job, and distributed ranking
    operators  -- DataFrame -> DataFrame building blocks (cleaning, KPIs, RFM, ...)
    sources    -- typed readers and writers (tables, text cache, exports, publishing)
    streaming  -- Structured Streaming versions of the loading jobs
    plans      -- ready-made jobs taking (spark, tables_root)
"""

__version__ = "0.1.0"
