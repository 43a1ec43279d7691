"""End-to-end jobs: each takes a session and the folder holding the raw tables."""

from importlib import resources


def sql_text(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over the raw tables as views."""
    return resources.files("spendcast.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    folder = resources.files("spendcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
