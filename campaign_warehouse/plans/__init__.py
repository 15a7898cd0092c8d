"""Whole jobs over a data folder: feed reports, warehouse reports and loads."""
