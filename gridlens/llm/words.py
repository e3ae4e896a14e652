"""Words of a text as bytes: ASCII white space separates, only A-Z fold to lower case.

``bytes.split`` splits at space and ``\\t\\n\\v\\f\\r`` and ``bytes.lower`` folds
A-Z alone, so both leave every other character as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def texts(column: pa.Array) -> Iterator[str]:
    """Each text of an Arrow column in turn; a null text is empty."""
    for value in column:
        yield value.as_py() or ""


def folded_words(text: str) -> list[bytes]:
    """Words of ``text`` with A-Z in lower case, UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()
