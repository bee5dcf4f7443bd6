"""Expected-result SQL (DuckDB dialect) stating what several jobs return, for testing them.

Each `<job>.sql` is a final SELECT over the shared definitions in `warehouse_tables.sql`; the raw
tables are expected as views under their own names (txn_feed, terminal_feed, blacklist_feed,
src_cards, src_accounts, src_clients, landing_files).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = "warehouse_tables"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _SHARED)


def statement(name: str) -> str:
    """The complete statement for one job: the shared definitions as a WITH clause, then its SELECT."""
    return statement_from((_HERE / f"{name}.sql").read_text())


def statement_from(body: str) -> str:
    """A final SELECT over the shared definitions, made into one complete statement."""
    shared = (_HERE / f"{_SHARED}.sql").read_text()
    lines = [ln for ln in shared.splitlines() if not ln.lstrip().startswith("--")]
    return "WITH " + "\n".join(lines) + "\n" + body


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
