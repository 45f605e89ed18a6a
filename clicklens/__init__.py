"""clicklens: session analytics over an e-commerce clickstream, built on Spark DataFrames.

The library rolls raw user actions up into sessions, selects the sessions an
analysis request asks about (its cohort) and reports on them: the share of
sessions per duration and step-count bucket, a reproducible stratified sample
of sessions, the hottest categories and the most active sessions in each.
Every operator is a lazy ``DataFrame -> DataFrame`` function made of Spark
built-ins, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation; only sources and sinks perform I/O.
"""

__version__ = "0.1.0"
