"""Analytical reports built on the warehouse.

Each report takes the bronze directory and, optionally, the directory of a built warehouse. If given,
the stored silver and gold tables are read; otherwise the required tables are computed from bronze.
"""
