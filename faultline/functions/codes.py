"""Parts of the composite message id and the group codes cut from it.

Layout of an id (and of a row key): level (1 character), flag (1), system (2),
business (3), error (3), system error (3), then the event time stamp.  A
group code is a prefix path starting at position 3, so its length alone says
which level it belongs to: 2 system, 5 business, 8 error, 11 system error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.text import col_of
from faultline.schema import LEVEL_ERROR, LEVEL_WARNING, REPORT_WIDTHS

# (column, position, length) of each id part; length None means "the rest".
ID_PARTS = [
    ("level", 1, 1),
    ("id_flag", 2, 1),
    ("id_sys", 3, 2),
    ("id_busi", 5, 3),
    ("id_err", 8, 3),
    ("id_sys_err", 11, 3),
    ("id_stamp", 14, None),
]


def id_part(c: str | Column, pos: int, length: int | None) -> Column:
    c = col_of(c)
    if length is None:
        return F.substring(c, pos, 2_147_483_647)
    return F.substring(c, pos, length)


def code_path(c: str | Column, width: int) -> Column:
    """Group code of the given width: ``substring(id, 3, width)``."""
    return F.substring(col_of(c), 3, width)


def code_paths(c: str | Column, widths=REPORT_WIDTHS) -> Column:
    """Array of the group codes an id counts toward."""
    return F.array(*[code_path(c, w) for w in widths])


def is_warning(c: str | Column) -> Column:
    return F.startswith(col_of(c), F.lit(LEVEL_WARNING))


def is_error(c: str | Column) -> Column:
    return F.startswith(col_of(c), F.lit(LEVEL_ERROR))
