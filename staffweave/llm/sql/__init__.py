"""Reference implementations of selected jobs, as plain DuckDB SQL over the `documents` and `embeddings` views.

The queries follow the definitions literally and are not optimized. The tests compare each job's output with its
reference query, on the columns that the query returns.
"""

from importlib import resources


def load_query(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
