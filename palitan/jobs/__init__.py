"""Batch jobs that update the warehouse or write a report. All jobs are safe to rerun."""
