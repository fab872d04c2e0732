"""Text cleaning as column expressions.

``strip_ws`` removes the same outer white space as Python's ``str.strip``.
``fold_text`` reproduces ``NFKD -> drop non-ASCII -> lower -> strip`` without
leaving the JVM: the per-character ASCII residue of the NFKD form is derived
from ``unicodedata`` once per process and applied with ``translate`` (one
character to one) plus, only for strings holding a character that expands to
several ASCII characters (ligatures, fractions, ellipsis), a code-point map.
Decomposition is per character and combining marks are non-ASCII, so the
per-character residue is exactly the residue of the whole string.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: ASCII controls 9-13 and 28-31,
# NEL, and every Unicode separator (Zs, Zl, Zp).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_OUTER_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_NON_ASCII = r"[^\x00-\x7F]"


def strip_ws(col: Column | str) -> Column:
    """Strip outer Unicode white space, as ``str.strip()`` does."""
    return F.regexp_replace(_col(col), _OUTER_WS, "")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@functools.cache
def _ascii_residues() -> tuple[dict[str, str], dict[str, str]]:
    """Map each non-ASCII code point to the ASCII part of its NFKD form,
    split into one-character and multi-character residues."""
    single: dict[str, str] = {}
    multi: dict[str, str] = {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        # Without a decomposition NFKD leaves the character as it is, and a
        # non-ASCII character alone leaves no ASCII residue.
        if not unicodedata.decomposition(ch):
            continue
        residue = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if len(residue) == 1:
            single[ch] = residue
        elif residue:
            multi[ch] = residue
    return single, multi


def _expand_multi(col: Column) -> Column:
    single, multi = _ascii_residues()
    del single
    keys = sorted(multi)
    mapping = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                                F.array(*[F.lit(multi[k]) for k in keys]))
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)
    expanded = F.array_join(
        F.transform(chars, lambda c: F.coalesce(F.try_element_at(mapping, c), c)), "")
    # translate() looks characters up in a hash map, so deleting the expanding
    # characters and comparing lengths is a linear-time presence test.
    has_multi = F.length(F.translate(col, "".join(keys), "")) < F.length(col)
    return F.when(has_multi, expanded).otherwise(col)


def ascii_fold(col: Column | str) -> Column:
    """Unicode NFKD, then drop every non-ASCII character (no case change)."""
    single, _ = _ascii_residues()
    keys = "".join(single)
    values = "".join(single[k] for k in single)
    expanded = _expand_multi(_col(col))
    return F.regexp_replace(F.translate(expanded, keys, values), _NON_ASCII, "")


def fold_text(col: Column | str) -> Column:
    """NFKD, delete non-ASCII, lower case, strip outer white space."""
    return strip_ws(F.lower(ascii_fold(col)))
