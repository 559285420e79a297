"""Loading the DuckDB statements kept beside the queries they restate.

Several queries ship an independent SQL formulation of what they return,
used by the test suite to check the Spark plan. The statements are templates
with ``{name}`` parameters; other braces (as in regular expressions) are
left alone.
"""

from __future__ import annotations

from pathlib import Path


def load_sql(module_file: str, name: str, **params: object) -> str:
    """Text of ``<name>.sql`` in the folder of ``module_file``, with parameters filled in."""
    text = (Path(module_file).parent / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text
