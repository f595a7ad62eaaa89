"""Offer keys.

Prints and taps name their offer inside the nested ``event_data`` payload;
payments carry it in a flat ``value_prop`` column.  Keys compare offers
exactly, so case, surrounding white space and Unicode form all matter.  The
canonical form below exists only to *report* such variants.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def canonical_offer(offer: Column | str) -> Column:
    """NFC form, trimmed of spaces and tabs at both ends, lower-cased.

    Spark has no Unicode normalisation built in, so NFC runs in an
    Arrow-batched pandas UDF; callers apply it to distinct offer strings only.
    """
    c = F.col(offer) if isinstance(offer, str) else offer
    return F.lower(F.btrim(_nfc(c), F.lit(" \t")))
