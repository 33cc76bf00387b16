"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is one statement over the raw tables registered as
views under their own names.  Tests run the statement in DuckDB and compare
its rows with the Spark query's.  ``_prelude.sql`` holds the staging and item
fact definitions the statements share; it is prepended as CTEs.  A statement
that begins with ``-- over a, b`` reads the results of the statements ``a`` and
``b``, or tables of the prelude, by these names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def _statement(name: str, prelude: str) -> str:
    """The statement called ``name`` with everything that it builds on."""
    folder = resources.files(__name__)
    if not folder.joinpath(f"{name}.sql").is_file():
        return f"{prelude}\nSELECT * FROM {name}"
    first, _, rest = _read(f"{name}.sql").strip().rstrip(";").partition("\n")
    if first == "-- uses prelude":
        return f"{prelude},\n{rest}"
    if first.startswith("-- over "):
        inputs = [f"{source} AS (\n{_statement(source, prelude)}\n)" for source in first.removeprefix("-- over ").split(", ")]
        return f"WITH {', '.join(inputs)}\n{rest}"
    return f"{first}\n{rest}"


def oracle_statements() -> dict[str, str]:
    prelude = _read("_prelude.sql").strip()
    names = sorted(p.name.removesuffix(".sql") for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return {name: _statement(name, prelude) for name in names if not name.startswith("_")}
