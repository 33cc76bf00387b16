"""Staging as SQL views: each ``<name>.sql`` is the definition of one view over the tables of the database ``{raw}``.

``{as_of}`` stands for the as-of time and ``{as_of_date}`` for its date.  The
views hold the rows of the tables that ``tillroll.operators.staging`` computes.
"""

from __future__ import annotations

from importlib import resources

from tillroll.config import AsOf


def view_definition(name: str, raw: str, cfg: AsOf) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return text.format(raw=raw, as_of=f"TIMESTAMP_NTZ'{cfg.as_of_ts.isoformat(sep=' ')}'", as_of_date=f"DATE'{cfg.as_of_date}'")
