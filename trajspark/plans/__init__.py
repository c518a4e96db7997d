"""Jobs over a dataset folder: each takes (spark, base_dir) and returns a DataFrame.

A dataset folder holds the Parquet tables ``gps_lines``, ``taxi_map``,
``space_cells``, ``stream_msgs``, ``position_store``, ``query_windows`` and
``point_probes``.  Jobs that must leave files behind (quarantine tables,
block stores, text exports) write them under a new folder of the session's
shared checkpoint root.  Next to each job module, ``*_SQL`` constants hold
DuckDB statements that state the same result over the same tables; the
tests compare the two.
"""
