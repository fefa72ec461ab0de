"""Rows from a parser as pandas frames of limited size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pandas as pd


def frames(rows: Iterable[tuple], columns: Sequence[str], size: int = 5000) -> Iterator[pd.DataFrame]:
    """Frames of at most ``size`` rows, each passed on before the next rows are parsed."""
    for part in batched(rows, size):
        yield pd.DataFrame(list(part), columns=columns)
