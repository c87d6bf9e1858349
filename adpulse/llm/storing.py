"""Intermediate tables kept as Parquet, for rows that are large in memory and small in columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from adpulse.session import ScratchFolder

_watched: list[list[ScratchFolder]] = []


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and go on from there.

    Like a checkpoint this cuts the lineage; compressed columns take a fraction of its
    space.  The folder can go once nothing reads the result any more (see ``stored_for_now``).
    """
    folder = ScratchFolder(df.sparkSession, "stored")
    for made in _watched:
        made.append(folder)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def stored_for_now() -> Iterator[None]:
    """Remove the tables stored inside this block at its end; results must be written by then."""
    made: list[ScratchFolder] = []
    _watched.append(made)
    try:
        yield
    finally:
        _watched.remove(made)
        for folder in made:
            folder.remove()
