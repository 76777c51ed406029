"""Customer records in one spelling, so that equal names, addresses and numbers compare equal."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A run of characters that Unicode counts as white space.
ANY_SPACE = r"\p{IsWhite_Space}+"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def standard_text(text: Column) -> Column:
    """``text`` in composed form with single spaces and no outer ones; empty text becomes null.

    Spark has no function for composed form.  Only texts beyond ASCII can need it, so
    only these leave the JVM.
    """
    composed = F.coalesce(_composed(F.when(text.rlike(r"[^\x00-\x7F]"), text)), text)
    return F.nullif(F.btrim(F.regexp_replace(composed, ANY_SPACE, " ")), F.lit(""))


def clean_customers(shoppers: DataFrame) -> DataFrame:
    """All customers with their text columns standardized and phone numbers cut down to digits.

    Case, accents and punctuation stay, as do leading zeros of postal codes.  Cleaning
    the result again changes nothing.
    """
    columns = {f.name: standard_text(F.col(f.name)) for f in shoppers.schema if isinstance(f.dataType, StringType)}
    digits = F.nullif(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit(""))
    return shoppers.withColumns(columns | {"phone_number": digits})
