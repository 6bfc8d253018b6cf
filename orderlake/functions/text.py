"""Text clean-up shared by every feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values the feeds write for a missing field.  The match is case-sensitive:
# 'Null' is ordinary text.
NULL_TOKENS = ("NULL", "null", "")


def nullify(c: Column) -> Column:
    """NULL when the value is NULL or one of the null tokens, else the value."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def nullify_all(df: DataFrame, exclude: tuple[str, ...] = ("_load_ts",)) -> DataFrame:
    """Apply :func:`nullify` to every string column except ``exclude``."""
    cols = []
    for field in df.schema.fields:
        if field.name in exclude or field.dataType.typeName() != "string":
            cols.append(F.col(field.name))
        else:
            cols.append(nullify(F.col(field.name)).alias(field.name))
    return df.select(*cols)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(c)


def packed_id(c: Column) -> Column:
    """An id as binary to join and group by: hexadecimal text takes half its length, any other text keeps its bytes.

    Equal ids and only they are equal packed; :func:`id_text` gives the text back.
    """
    return F.when(c.rlike(r"\A(?:[0-9a-f]{2})+\z"), F.concat(F.unhex(F.lit("01")), F.unhex(c))).otherwise(
        F.concat(F.unhex(F.lit("00")), c.cast("binary")))


def id_text(c: Column) -> Column:
    """The text of a :func:`packed_id`."""
    body = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(body))).otherwise(body.cast("string"))
