"""Runnable jobs: each takes a session and the folder of warehouse tables.

A plan wires stored tables to operators and returns the result DataFrame;
plans that must persist a table write it under the session's shared folder
and return it read back.
"""
