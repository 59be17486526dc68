"""Reference SQL for the corpus queries expressible in plain DuckDB SQL over the table views."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
