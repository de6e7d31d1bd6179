"""Helpers for lazy evaluation, memoization and concurrent execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
T = TypeVar("T")

Tables = Mapping[str, DataFrame]


class LazyMapping(Mapping[str, T]):
    """A thread-safe mapping that calls ``builder(name)`` on first access and caches the result.

    Other threads block while a value is being built. Exceptions are cached and re-raised for every caller.
    """

    def __init__(self, names: Iterable[str], builder: Callable[[str], T]) -> None:
        self._build = builder
        self._locks = {name: threading.Lock() for name in names}
        self._values: dict[str, T] = {}
        self._failures: dict[str, Exception] = {}

    @classmethod
    def of(cls, builders: Mapping[str, Callable[[], T]]) -> LazyMapping[T]:
        """Create a lazy mapping with a separate builder for each name."""
        return cls(builders, lambda name: builders[name]())

    def __getitem__(self, name: str) -> T:
        with self._locks[name]:
            if name in self._failures:
                raise self._failures[name]
            if name not in self._values:
                try:
                    self._values[name] = self._build(name)
                except Exception as exc:
                    self._failures[name] = exc
                    raise
            return self._values[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def map_concurrently(
    spark: SparkSession, names: Iterable[K], func: Callable[[K], T]
) -> dict[K, T]:
    """Call ``func(name)`` concurrently for all names so that small Spark jobs share the cluster.

    Waits for every call to finish before returning or raising the first exception.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent functions concurrently and return their results in argument order."""
    return list(
        map_concurrently(
            spark, range(len(funcs)), lambda index: funcs[index]()
        ).values()
    )


def memoize(builder: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls ``builder`` on first use and caches the result."""
    cache = LazyMapping.of({"result": builder})
    return lambda: cache["result"]
