"""Reference SQL queries that define each job's expected output, run in DuckDB against the source tables.

Each package keeps its queries in its `sql` directory. They favour clarity and exact decimals over scalability, and
the tests validate the Spark jobs against them. `${name}` in a file includes another file, and `${name old=new}`
includes that file with `new` substituted wherever it would include `old`.
"""

import re
from pathlib import Path

_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def load_query(name: str, *extra_dirs: Path, **overrides: str) -> str:
    """Load `<name>.sql` and recursively expand its includes. `overrides` maps query names to their replacements."""
    if name in overrides:
        return load_query(overrides[name], *extra_dirs)

    def expand_include(match: re.Match) -> str:
        include_name, *inline_overrides = match[1].split()
        return load_query(
            include_name,
            *extra_dirs,
            **overrides | dict(pair.split("=") for pair in inline_overrides),
        )

    for sql_dir in (*extra_dirs, *_SQL_DIRS):
        if (file := sql_dir / f"{name}.sql").exists():
            return re.sub(
                r"\$\{([\w =]+)}", expand_include, file.read_text(encoding="utf-8")
            )
    raise KeyError(name)
