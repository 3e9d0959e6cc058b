"""The warehouse jobs, as functions from DataFrames to DataFrames.

Each module covers one subject area.  Inputs are the staging tables (or
any frames with their columns); outputs keep the warehouse's column names.
"""
