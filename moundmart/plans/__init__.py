"""Batch jobs for export, load, build and repair, and the hourly pipeline that orchestrates them."""
