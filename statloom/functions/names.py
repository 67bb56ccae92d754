"""Name standardisation: accent-, case- and punctuation-free match keys and PascalCase ids.

Unicode compatibility decomposition has no Spark built-in, so the key is computed by an
Arrow-batched pandas UDF. Callers apply it to the distinct names of a column and join the keys back,
so each distinct name is normalised once however many rows carry it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statloom.runtime import ship_by_value

ship_by_value(__name__)

def match_key_text(name: str | None) -> str | None:
    """NFKD, drop combining marks, lower-case, collapse runs of non-letters/digits to one space, trim."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    out = []
    pending_space = False
    for ch in stripped:
        if ch.isalnum():
            if pending_space and out:
                out.append(" ")
            pending_space = False
            out.append(ch)
        else:
            pending_space = True
    return "".join(out)


def pascal_text(key: str | None) -> str | None:
    """Upper-case the first letter of each word of a match key and join the words."""
    if key is None:
        return None
    return "".join(w[:1].upper() + w[1:] for w in key.split(" ") if w)


@F.pandas_udf(StringType())
def match_key(names: pd.Series) -> pd.Series:
    return names.map(match_key_text, na_action="ignore")


def name_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their match key and PascalCase id."""
    distinct = df.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    keyed = distinct.withColumn("match_key", match_key("name"))
    words = F.split(F.col("match_key"), " ")
    pascal = F.array_join(
        F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 20))),
        "",
    )
    return keyed.withColumn("pascal_id", pascal)
