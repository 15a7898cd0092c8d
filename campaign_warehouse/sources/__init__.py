"""Readers: drop-folder listing, report rows, advertiser list, report CSVs, warehouse."""

from campaign_warehouse.sources.tables import FeedTables, stored_warehouse
from campaign_warehouse.sources.files import match_file_names, scan_dated_files, scan_month_files
from campaign_warehouse.sources.advertisers import dedupe_advertisers, scan_advertisers
from campaign_warehouse.sources.key_maps import key_map, scan_key_maps

__all__ = [
    "FeedTables",
    "stored_warehouse",
    "match_file_names",
    "scan_dated_files",
    "scan_month_files",
    "dedupe_advertisers",
    "scan_advertisers",
    "key_map",
    "scan_key_maps",
]
