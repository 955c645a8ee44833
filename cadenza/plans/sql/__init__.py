"""Reference SQL (DuckDB dialect) stating what each catalogue query returns.

``layers.sql`` rebuilds bronze, silver, matched tracks, gold and the flattened
responses as common table expressions over the input tables; each
``<query>.sql`` adds the final SELECT. The test suite runs these in DuckDB over
the same input tables and compares them with the Spark jobs. The SQL calls a function
``name_key(text)``, the key of an artist or track name, which has to be registered first.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
