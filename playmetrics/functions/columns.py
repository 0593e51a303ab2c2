"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmetrics import rules

ColumnOrName = Column | str

# Zoneless epoch that microsecond counts are added to.
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Whole floating values below this magnitude are rendered as integer text.
_WHOLE_NUMBER_LIMIT = 1e15
# Integer text: optional minus sign and digits, nothing else.
_INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_fingerprint(
    user: ColumnOrName, ts: ColumnOrName, name: ColumnOrName, prev_ts: ColumnOrName
) -> Column:
    """Content-derived event id: MD5 hex of user|timestamp|name|previous timestamp.

    A NULL text part contributes '' while a NULL timestamp makes the whole id
    NULL, so every event without a timestamp shares the NULL id.  ``concat``
    (not ``concat_ws``) is what propagates that NULL.
    """
    return F.md5(
        F.concat(
            F.coalesce(_col(user), F.lit("")),
            F.lit("|"),
            _col(ts).cast("string"),
            F.lit("|"),
            F.coalesce(_col(name), F.lit("")),
            F.lit("|"),
            F.coalesce(_col(prev_ts).cast("string"), F.lit("")),
        )
    )


def micros_to_datetime(micros: ColumnOrName) -> Column:
    """Epoch microseconds to a zoneless timestamp, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_NTZ_EPOCH))


def number_as_text(value: ColumnOrName) -> Column:
    """Render a float or double as text; whole values below 1e15 without '.0'."""
    v = _col(value)
    whole = (F.abs(v) < F.lit(_WHOLE_NUMBER_LIMIT)) & (F.rint(v) == v)
    return F.when(whole, v.cast("bigint").cast("string")).otherwise(v.cast("string"))


def value_as_text(value_struct: ColumnOrName) -> Column:
    """First non-NULL typed slot (string, int, float, double) as text."""
    v = _col(value_struct)
    return F.coalesce(
        v["string_value"],
        v["int_value"].cast("string"),
        number_as_text(v["float_value"]),
        number_as_text(v["double_value"]),
    )


def integer_text_to(text: ColumnOrName, type_name: str) -> Column:
    """Parse integer text (spaces around allowed) into ``type_name``; else NULL.

    '3.7', '1e2', 'abc' and out-of-range values all give NULL, never an error.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(type_name))


def try_cast(text: ColumnOrName, type_name: str) -> Column:
    """``try_cast``: NULL instead of an error when the text does not convert."""
    return _col(text).try_cast(type_name)


def purchase_validation(text: ColumnOrName) -> Column:
    """Purchase validation flag from free text: lower-cased, untrimmed.

    '1', 'true', 't', 'yes' are true; '0', 'false', 'f', 'no' are false;
    anything else (including 'y' or 'yes ') is NULL.
    """
    t = F.lower(_col(text))
    return F.when(t.isin(rules.VALIDATED_TRUE), F.lit(True)).when(
        t.isin(rules.VALIDATED_FALSE), F.lit(False)
    )


def date_key(d: ColumnOrName) -> Column:
    """Integer yyyymmdd key of a date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_quickplay(name: ColumnOrName) -> Column:
    """Quickplay name test with LIKE semantics (the underscore is a wildcard)."""
    return _col(name).like(rules.QUICKPLAY_LIKE)


def event_group(name: ColumnOrName) -> Column:
    """Event group of a name; 'Other' for unknown names, NULL for a NULL name."""
    n = _col(name)
    expr = F.when(n.isNull(), F.lit(None).cast("string"))
    for group, names in rules.EVENT_GROUPS.items():
        expr = expr.when(n.isin(names), F.lit(group))
    return expr.otherwise(F.lit(rules.OTHER_GROUP))


def content_mode(name: ColumnOrName) -> Column:
    """Game mode that decides which content an event refers to, else NULL."""
    n = _col(name)
    return F.when(is_quickplay(n), F.lit("Quickplay")).when(
        n.isin(rules.PROGRESSIVE_MODE_EVENTS), F.lit("Progressive")
    )


def game_mode(name: ColumnOrName) -> Column:
    """Game mode of an event name (Quickplay, Progressive, Cross-mode, Not applicable)."""
    n = _col(name)
    return (
        F.when(is_quickplay(n), F.lit("Quickplay"))
        .when(n.isin(rules.PROGRESSIVE_MODE_EVENTS), F.lit("Progressive"))
        .when(n.isin(rules.CROSS_MODE_EVENTS), F.lit("Cross-mode"))
        .otherwise(F.lit(rules.NOT_APPLICABLE))
    )


def level_action(name: ColumnOrName) -> Column:
    """Start/End/Complete/Fail/Retry/Reset for the progressive and quickplay level names."""
    n = _col(name)
    expr = None
    for event, action in rules.LEVEL_ACTIONS.items():
        cond = n.isin(event, event + rules.QUICKPLAY_SUFFIX)
        expr = F.when(cond, F.lit(action)) if expr is None else expr.when(cond, F.lit(action))
    return expr


def gameplay_action(name: ColumnOrName) -> Column:
    """Gameplay action of an event name, 'Not applicable' when it has none."""
    n = _col(name)
    expr = level_action(n)
    for event, action in rules.OTHER_ACTIONS.items():
        expr = expr.when(n == event, F.lit(action))
    return expr.otherwise(F.lit(rules.NOT_APPLICABLE))


def gameplay_outcome(name: ColumnOrName) -> Column:
    """Gameplay outcome of an event name, 'Not applicable' when it has none."""
    n = _col(name)
    expr = None
    for outcome, names in rules.OUTCOMES.items():
        cond = n.isin(names)
        expr = F.when(cond, F.lit(outcome)) if expr is None else expr.when(cond, F.lit(outcome))
    return expr.otherwise(F.lit(rules.NOT_APPLICABLE))


def is_level_event(name: ColumnOrName) -> Column:
    return _col(name).isin(rules.LEVEL_EVENTS)


def is_completion_event(name: ColumnOrName) -> Column:
    return _col(name).isin(rules.COMPLETION_EVENTS)


def is_failure_event(name: ColumnOrName) -> Column:
    return _col(name).isin(rules.FAILURE_EVENTS)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, NULL on a zero denominator."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = F.lit(scale) * num
    return F.try_divide(num, _col(denominator).cast("double"))


def asc_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
