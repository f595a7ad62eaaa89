"""Exposing event tables to Spark SQL by name.

Views are registered under names the caller chooses (or fresh unique
names), so registering never replaces a view the caller already uses.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from eventfeatures.operators.prepare import event_frame
from eventfeatures.sources.tables import EventTables


def register_views(tables: EventTables, names: Mapping[str, str] | None = None,
                   normalized: bool = True) -> dict[str, str]:
    """Register prints, taps and payments as temporary views; returns role -> view name.

    With ``normalized`` the views hold event frames (flat offer, parsed
    ``day``); otherwise the tables as stored.
    """
    suffix = uuid.uuid4().hex[:12]
    out = {}
    for role, df in tables.named().items():
        name = (names or {}).get(role, f"{role}_{suffix}")
        (event_frame(df, role) if normalized else df).createOrReplaceTempView(name)
        out[role] = name
    return out


DAILY_ACTIVITY_SQL = """
SELECT user_id, value_prop, day,
       count_if(source = 'prints') AS n_prints,
       count_if(source = 'taps') AS n_taps,
       count_if(source = 'payments') AS n_payments,
       CAST(coalesce(sum(total), 0) AS DOUBLE) + coalesce(sum(excess), 0D) AS amount
FROM (SELECT * FROM {prints} UNION ALL SELECT * FROM {taps} UNION ALL SELECT * FROM {payments})
WHERE user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL
GROUP BY user_id, value_prop, day
"""


def daily_activity_sql(spark: SparkSession, tables: EventTables) -> DataFrame:
    """Daily key activity written as Spark SQL over registered views of the event frames."""
    views = register_views(tables)
    return spark.sql(DAILY_ACTIVITY_SQL.format(**views))
