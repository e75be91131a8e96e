"""The queries' results stated a second time, as plain DuckDB SQL over views named after the input tables.

The statements are written for clarity and not for speed; the tests compare each query with its own.
A first line `-- uses: a, b` names common table expressions from the folder `shared`.
"""

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    return prepend_shared_ctes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_shared_ctes(text: str) -> str:
    """Put the shared expressions that `text` names in front of it, in the order given."""
    if not text.startswith(_USES_DIRECTIVE):
        return text
    used = (
        name.strip()
        for name in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
    )
    shared = (
        files(__name__).joinpath("shared", f"{name}.sql").read_text(encoding="utf-8")
        for name in used
    )
    return "with {}select * from (\n{})".format(",\n".join(shared), text)
