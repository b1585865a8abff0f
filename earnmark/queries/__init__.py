"""Every job and report as a function of a session and a folder of tables.

The folder holds the load log and the raw tables, as a store or as ``<table>.parquet``. It is
only read. A query that writes tables does so in a working copy in shared scratch space, and
returns the stored rows. To keep the tables, call the same job in ``earnmark.plans`` on a store.
"""
