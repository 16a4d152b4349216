"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_of


def title_case(c) -> Column:
    """Capitalise every maximal run of letters (any script); non-letters stay as they are.

    "o'brien mc-coy 3rd FIRE/rx" becomes "O'Brien Mc-Coy 3Rd Fire/Rx".  A
    letter run restarts after any non-letter, as Python's ``str.title`` does.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(col_of(c).isNotNull(), F.array_join(cased, ""))
