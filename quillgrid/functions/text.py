"""Text folding and cell access as Spark Column expressions.

Sheets, titles and labels in the reports are matched on a *folded key*:
the text is canonically decomposed, accents are dropped, only ASCII letters
are kept and the result is lower-cased.  "Tổng sản phẩm trong nước (GDP)"
folds to ``tongsanphamtrongnuocgdp``.

Spark has no Unicode normalisation function, so the fold is built from
``translate`` with a table generated from :mod:`unicodedata`: every code point
whose canonical decomposition keeps exactly one ASCII letter maps to that
letter.  Input already in decomposed form needs no table, because the
combining marks are removed together with every other non-letter.  The whole
expression stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one letter without a canonical decomposition that the reports need:
# Vietnamese d with stroke, folded to a plain d unless strict folding is asked.
D_STROKE = "đĐ"
D_PLAIN = "dd"


def _ascii_letters(s: str) -> str:
    return "".join(ch for ch in s if ("a" <= ch <= "z") or ("A" <= ch <= "Z"))


@functools.lru_cache(maxsize=None)
def fold_table() -> tuple[str, str]:
    """Return the (source, target) strings of the decomposition table."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        dec = unicodedata.decomposition(ch)
        if not dec or dec.startswith("<"):
            continue
        base = _ascii_letters(unicodedata.normalize("NFD", ch))
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_py(text: str | None, map_d: bool = True) -> str | None:
    """Plain-Python fold, used on executors and as a test oracle."""
    if text is None:
        return None
    if map_d:
        text = text.replace("đ", "d").replace("Đ", "D")
    return _ascii_letters(unicodedata.normalize("NFD", text)).lower()


def fold_key(col: Column | str, map_d: bool = True) -> Column:
    """Fold a string column to its accent-free lower-case letter key.

    ``map_d=False`` gives the strict key, in which ``đ`` vanishes instead of
    becoming ``d`` ("Vốn đầu tư" gives ``vonautu``).
    """
    c = F.col(col) if isinstance(col, str) else col
    src, dst = fold_table()
    if map_d:
        src, dst = src + D_STROKE, dst + D_PLAIN
    return F.lower(F.regexp_replace(F.translate(c, src, dst), "[^A-Za-z]", ""))


def plain_letters(col: Column | str) -> Column:
    """Lower-case text without accents, in whatever Unicode form; all else stays."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = fold_table()
    return F.lower(F.regexp_replace(F.translate(c, src + D_STROKE, dst + D_PLAIN), r"\p{M}", ""))


def cell(i: int, cells: str = "cells") -> Column:
    """The i-th (0-based) cell struct of a row; NULL past the end of the array."""
    return F.get(F.col(cells), F.lit(i))


def cell_text(i: int, cells: str = "cells") -> Column:
    """Text of the i-th cell; NULL when the cell is numeric, blank or absent."""
    return cell(i, cells).getField("text")


def cell_num(i: int, cells: str = "cells") -> Column:
    """Number of the i-th cell; NULL when it is text, blank or absent."""
    return cell(i, cells).getField("num")


def is_text(c: Column) -> Column:
    """A cell is text when its text field is set; a number stored as text is text."""
    return c.getField("text").isNotNull()


def is_blank(c: Column) -> Column:
    """A cell is blank when neither field is set."""
    return c.getField("text").isNull() & c.getField("num").isNull()


def first_path_segment(path: Column | str = "path") -> Column:
    """The office that owns a stored object: the first '/'-separated segment."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", 1)


def trim_trailing_blanks(cells: Column | str = "cells") -> Column:
    """Drop blank cells at the end of a cells array, so padded and unpadded rows compare equal."""
    c = F.col(cells) if isinstance(cells, str) else cells
    # Position (1-based) of the last non-blank cell, 0 when the row is blank.
    last = F.aggregate(
        F.transform(c, lambda x, i: F.when(~is_blank(x), i + 1).otherwise(0)),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.slice(c, 1, last)
