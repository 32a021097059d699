"""Independent SQL statements of what the reports compute, used to check them.

Each ``sql/<report>.sql`` file is plain SQL over views named after the store
tables. The statements round with integer arithmetic so that the engine
running them needs no decimal-division rules of its own.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("soundledger.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("soundledger.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
