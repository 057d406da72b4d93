"""Naive DuckDB reference queries over the extracts, used by tests as each plan's expected output.

Each file in ``sql/`` contains one query and may declare dependencies on others in ``-- uses:`` header lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_DIRECTIVE = "-- uses:"


def load_specifications(*folders: Path) -> dict[str, str]:
    """Return the queries in ``folders`` keyed by name, each with its dependencies included as CTEs."""
    queries = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        headers = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in queries[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        direct_deps = [dep.strip() for header in headers for dep in header.split(",")]
        return list(
            dict.fromkeys(
                query_name
                for dep in direct_deps
                for query_name in [*resolve_dependencies(dep), dep]
            )
        )

    def build_standalone_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_standalone_query(name) for name in queries}
