"""Ready-made jobs.  Each takes ``(spark, root)``, where ``root`` is the folder
holding the input tables (``invoice_lines``, ``export_rows``, ``series_history``),
and returns a DataFrame.  Jobs that write tables put them under the session's
shared folder (see :func:`tillroll.session.job_dir`) unless given ``out``.

Many jobs carry a reference SQL text (a ``*_SQL`` constant beside the job) that
states the same result over the raw tables; the tests run it in DuckDB and
compare.
"""
