"""Every job and report as a function of a session and a data folder.

The folder holds each input table as ``<name>.parquet``. A query that runs a job gives it a new
store in the shared scratch folder, so it shows what the job would publish and changes nothing.
"""
