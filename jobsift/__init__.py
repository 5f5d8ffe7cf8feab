"""jobsift: job-posting extraction and bookkeeping as Spark DataFrame jobs.

Captured result cards, result and detail pages, search profiles, candidate
feeds, run logs, application attempts and refresh schedules go in; postings,
dispositions, history snapshots, published position records and run reports
come out.  Every job is a plain ``DataFrame -> DataFrame`` function; the
``plans`` package wires them into named jobs that read a folder of Parquet
tables.
"""

__all__ = ["rules", "session", "tables"]
