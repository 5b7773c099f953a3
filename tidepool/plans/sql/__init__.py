"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job,
read over the stored tables registered as views under their names.  The test
suite runs each file and compares the job's output with it.  ``{job}`` in a
file stands for the SQL of another job."""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in sorted(resources.files(__name__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return {name: re.sub(r"\{([a-z_]+)\}", lambda m: f"(\n{out[m[1]]}\n)", sql) for name, sql in out.items()}
