"""Plain SQL statements of what some queries return, kept beside their code.

They state a result directly from its definition, usually as correlated
aggregates over raw rows, and serve as independent checks of the Spark
plans (for example with DuckDB over the same Parquet tables, registered as
views under their table names).  ``lenient_date`` expands to the date rule
of :mod:`eventfeatures.functions.dates`.
"""

from __future__ import annotations

from importlib import resources


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def lenient_date_sql(column: str) -> str:
    """SQL expression reading ``column`` as a lenient date."""
    return "(" + _read("eventfeatures.functions", "lenient_date.sql").format(col=column).strip() + ")"


def statement(package: str, name: str, **params) -> str:
    """Load ``<name>.sql`` from ``package`` and fill its parameters."""
    text = _read(package, f"{name}.sql")
    fill = {"date_day": lenient_date_sql("day"), "date_pay": lenient_date_sql("pay_date"),
            "events": events_sql()}
    fill.update({k: str(v) for k, v in params.items()})
    return text.format(**fill)


def events_sql() -> str:
    """SELECT of all three tables as one event relation (the event frame's columns)."""
    day, pay = lenient_date_sql("day"), lenient_date_sql("pay_date")
    return (
        "SELECT 'prints' AS source, user_id, event_data.value_prop AS value_prop, "
        f"event_data.position AS position, day AS raw_day, {day} AS day, "
        "CAST(NULL AS DOUBLE) AS total, landed_at FROM prints "
        "UNION ALL SELECT 'taps', user_id, event_data.value_prop, event_data.position, day, "
        f"{day}, CAST(NULL AS DOUBLE), landed_at FROM taps "
        "UNION ALL SELECT 'payments', user_id, value_prop, CAST(NULL AS BIGINT), pay_date, "
        f"{pay}, total, landed_at FROM payments"
    )
