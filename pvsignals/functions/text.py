"""Text normalisation and number parsing.

Report files store text padded with blanks, and an all-blank field means "missing".
Every text column is therefore read with trailing blanks removed and empty text turned
into NULL.  Leading blanks are kept: they are part of the stored value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, or a leading point.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def blank_to_null(c: Column | str) -> Column:
    """Remove trailing blanks; empty text becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.rtrim(c), F.lit(""))


def parse_plain_number(c: Column | str) -> Column:
    """Read text as a decimal number with a point separator.

    Surrounding blanks are ignored.  Anything else that is not a plain number
    (empty text, ``NaN``, ``n/a``, a comma decimal such as ``80,5``, exponents)
    gives NULL instead of an error.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def normalise_text_columns(df, columns):
    """Apply :func:`blank_to_null` to the named columns, keeping their positions."""
    cols = set(columns)
    return df.select(*[blank_to_null(f.name).alias(f.name) if f.name in cols else F.col(f.name)
                       for f in df.schema.fields])
