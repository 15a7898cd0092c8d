"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module is a plain SQL statement over the input
tables registered as views under their own names. Tests run them in DuckDB and compare
the results with the Spark jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ALL = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
