"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, one file per result. They specify a query's expected output
and are not tuned for scale; the tests compare the Spark results against them. A file can declare dependencies
on other files with a line such as ``-- uses: stg_green, stg_yellow``.
"""

import re
from collections.abc import Iterable
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def load_definitions(extra_dirs: Iterable[Path] = ()) -> dict[str, str]:
    """Return all definitions keyed by name, each as a single statement with its dependencies as CTEs."""
    root_dirs = (PACKAGE_FOLDER, *extra_dirs)
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for root in root_dirs
        for file in sorted(root.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        directives = re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.MULTILINE)
        direct_deps = [dep for directive in directives for dep in directive.split(", ")]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
