"""Text clean-up: Unicode-aware trimming, case folding and header detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (the no-break space and tabs included).
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Cell 0 values (stripped, lower-cased) that mark a repeated table header row.
HEADER_CELL0_EQUALS = "no"
HEADER_CELL0_CONTAINS = "provinsi"
# Cell 1 values (stripped, lower-cased) that mark a repeated table header row.
HEADER_CELL1_VALUES = ["provinsi", "kabupaten/kota", "kabupaten", "kota"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def fold_upper(c) -> Column:
    """Trimmed text upper-cased with the full Unicode case mapping."""
    return F.upper(strip_ws(c))


def cell(cells, i: int) -> Column:
    """Cell ``i`` of an array of cells, null when the row is shorter."""
    return F.get(_col(cells), i)


def is_header_cells(cells) -> Column:
    """True for a repeated table header row, judged on cells 0 and 1.

    A missing cell counts as ''. The rule matches the header rows a
    paginated dashboard repeats inside its table body.
    """
    c0 = F.lower(strip_ws(F.coalesce(cell(cells, 0), F.lit(""))))
    c1 = F.lower(strip_ws(F.coalesce(cell(cells, 1), F.lit(""))))
    return (
        (c0 == F.lit(HEADER_CELL0_EQUALS))
        | F.contains(c0, F.lit(HEADER_CELL0_CONTAINS))
        | c1.isin(*HEADER_CELL1_VALUES)
    )


def like_contains_pattern(term) -> Column:
    """LIKE pattern matching ``term`` anywhere, upper-cased.

    '%' and '_' inside the term stay wildcards; a backslash is doubled so it
    matches itself instead of escaping the next character.
    """
    t = F.upper(_col(term))
    t = F.replace(t, F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), t, F.lit("%"))
