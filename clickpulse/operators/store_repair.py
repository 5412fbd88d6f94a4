"""Repair ranking-store entries that hold a whole day's report instead of one area's ranking."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Number(str):
    """A JSON number as it was written."""


class Members(list):
    """The members of a JSON object in their order."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _text(value: str) -> str:
    try:
        value.encode("utf-8")
    except UnicodeEncodeError:  # half of a surrogate pair can only be written as an escape
        return json.dumps(value)
    return json.dumps(value, ensure_ascii=False)


def own_ranking(payload: str | None, field: str | None) -> tuple[bool, str | None]:
    """Whether ``payload`` is a whole day's report, and the compact ranking it holds for ``field``.

    A report is an object with members, all of them objects that hold only
    numbers. Numbers and the order of members stay as written. If a name
    occurs twice, the last one counts, as JSON readers have it.
    """
    try:
        report = json.loads(payload or "", object_pairs_hook=Members, parse_int=Number, parse_float=Number, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return False, None
    rankings = [value for _, value in report] if isinstance(report, Members) else []
    if not rankings or not all(isinstance(r, Members) and all(isinstance(n, Number) for _, n in r) for r in rankings):
        return False, None
    own = dict(report).get(field)
    return True, None if own is None else "{" + ",".join(f"{_text(name)}:{number}" for name, number in own) + "}"


def repair_store(store: DataFrame) -> DataFrame:
    """Store rows with ``repaired``: a struct of ``legacy`` (holds a whole report) and the ``payload`` it should have.

    The payload is null where a report lacks the row's own area.
    """

    @F.pandas_udf("legacy boolean, payload string")
    def repaired(payloads: pd.Series, fields: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([own_ranking(p, f) for p, f in zip(payloads, fields, strict=True)], columns=["legacy", "payload"])

    return store.withColumn("repaired", repaired("payload", "field"))
