"""Text helpers: display names and accent-, case- and blank-insensitive keys."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str = "nombre", last: Column | str = "apellido") -> Column:
    """First name, one space, last name, exactly as stored; null if either is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database of the running Python: every code point
    of the Basic Multilingual Plane whose NFD form is a single base character
    followed only by combining marks maps to that base character. Mapping
    them with ``translate`` and then dropping any remaining combining marks
    equals "decompose, then drop the marks", without leaving the JVM.
    """
    src, dst = [], []
    for cp in range(0x00C0, min(sys.maxunicode, 0xFFFF) + 1):
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) < 2 or nfd == ch:
            continue
        base, marks = nfd[0], nfd[1:]
        if unicodedata.combining(base) or not all(unicodedata.combining(m) for m in marks):
            continue
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(text: Column | str) -> Column:
    """``text`` decomposed (NFD) with its combining marks removed."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(text), src, dst), r"\p{M}+", "")


def normalized_text(text: Column | str) -> Column:
    """Matching key: accents dropped, lower-cased, trimmed, inner blanks collapsed.

    Case, accents, composed versus decomposed accents and surrounding blanks
    do not matter; any other spelling difference does. Null stays null.
    """
    t = F.lower(strip_accents(text))
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(t, r"(?U)\s+", " ")


def normalize_sex(value: Column | str = "sexo") -> Column:
    """'F', 'M' or 'otro' from uncontrolled sex text."""
    v = F.lower(F.trim(_col(value)))
    return (
        F.when(v.isin("f", "femenino"), F.lit("F"))
        .when(v.isin("m", "masculino"), F.lit("M"))
        .otherwise(F.lit("otro"))
    )
