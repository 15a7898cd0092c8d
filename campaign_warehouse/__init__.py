"""Validated, incremental loading of daily video-ad delivery reports into a warehouse.

The warehouse has three dimensions (campaign, ad_order, creative) and three daily fact
tables (campaign_daily, order_daily, creative_daily). Reports arrive as one CSV file per
day; a file is committed only when its entity counts are plausible and the all-time
totals of every campaign agree across the three fact levels.

Subpackages:

* ``functions``  - column expressions: text to integers, text to epoch dates, file names.
* ``sources``    - readers for the drop-folder listing, report rows, advertiser list,
                   report CSV folders and the stored warehouse tables.
* ``operators``  - DataFrame-to-DataFrame building blocks: advertiser filter, per-file
                   rollups, dimension inserts, fact upserts and the data checks.
* ``plans``      - whole jobs: file loads, month and dated runs, backfills, reports.
* ``streaming``  - Structured Streaming jobs over landing report files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
