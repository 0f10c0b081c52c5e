"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.session import work_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Runs of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Runs of digits, lower-case ASCII letters and all non-ASCII characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so word counts don't depend on a locale."""
    return F.translate(text, UPPER, UPPER.lower())


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(PLAIN_WORD), F.lit(0))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared work folder and read it back.

    Cuts the lineage in a way that survives lost executors, and gives the
    optimizer the true size for choosing joins.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def source_key(source: Column) -> Column:
    """A non-null text key, so that rows without a source form one group of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
