"""Helpers for building column expressions."""

import functools
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder, since every operator in an expression costs a JVM call.

    Calls with `Column` or unhashable arguments bypass the cache.
    """
    cached_build = functools.lru_cache(maxsize=64)(build)

    @functools.wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = all(
            isinstance(arg, Hashable) and not isinstance(arg, Column)
            for arg in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def map_lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], data_type: str = "string"
) -> Column:
    """Look up `key` in a small mapping, returning null if it is missing."""
    if not mapping:
        return lit(None).cast(data_type)
    return try_element_at(_map_literal(tuple(mapping.items())), as_column(key)).cast(
        data_type
    )


@reusable
def _map_literal(items: tuple[tuple[Any, Any], ...]) -> Column:
    return create_map(*(lit(part) for item in items for part in item))
