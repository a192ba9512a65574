"""Column expressions the text operators share.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as ``row``, their ``text``, and as ``key`` the id with a
    hash of the text, which tells rows with the same id apart."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(whole(text_col)).alias("mark"))
    return docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), key.alias("key"))
