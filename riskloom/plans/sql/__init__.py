"""DuckDB statements of what some queries return, used to test the Spark jobs.

Each ``<query>.sql`` file states one query's result over the raw tables,
registered as views under their table names. A file whose first line is
``-- uses: <fragment>`` continues the ``WITH`` clause of ``<fragment>.sql``
(files starting with an underscore are such shared fragments).
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    texts = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}

    def expand(text: str) -> str:
        first, _, rest = text.partition("\n")
        if first.startswith("-- uses:"):
            return expand(texts[first.split(":", 1)[1].strip()]) + "\n" + rest
        return text

    return {name: expand(text) for name, text in texts.items() if not name.startswith("_")}
