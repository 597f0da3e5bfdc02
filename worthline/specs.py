"""Reference DuckDB queries that define each job's expected output. Tests validate the Spark jobs against them.

Each query is stored in the `sql` folder of its job's package. A line such as `-- uses: holdings, owners`
declares dependencies on other queries, which are included as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_spec_names(*extra_folders: Path) -> set[str]:
    """Return the names of all specs in the library and under the given folders."""
    return set(_files(extra_folders))


def load_spec(name: str, *extra_folders: Path) -> str:
    """Load the named spec and its dependencies as one self-contained query over the input tables."""
    files, ctes = _files(extra_folders), {}

    def add_cte(spec_name: str) -> None:
        sql = files[spec_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(spec_name, f"{spec_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _files(extra_folders: tuple[Path, ...]) -> dict[str, Path]:
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in folder.glob("*/sql/*.sql")
    }
