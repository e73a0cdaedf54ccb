"""Composed jobs: each takes a session and the folder holding the tables.

Jobs whose purpose includes writing (a quarantine, a snapshots table, a
published folder, a log) write under a new run folder in the shared folder
named by ``spark.checkpoint.dir`` and return the written table read back.
"""
