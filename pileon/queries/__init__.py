"""Every job and report as a function of a session and a folder of landed tables.

The folder is only read. A job that keeps tables runs against a new store in scratch space, so these functions show
what a job would do without touching a live store. Each `*_sql` module states the same results in plain DuckDB SQL,
which the tests compare with.
"""
