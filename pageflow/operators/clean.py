"""Typing and cleaning of raw observation lines.

A raw observation holds four text fields as scraped: ``date``, ``temperature``, ``humidity``
and ``wind_speed``. Typing turns them into a UTC timestamp and three 32-bit floats; cleaning
drops every line whose typed fields are not all usable. All of it is one narrow projection
and filter: no shuffle and no Python, so it pipelines inside a single codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions.parse import parse_float, parse_timestamp
from pageflow.functions.text import ASCII_SPACE

# The unit each measure is written with; it is removed before the number is read.
UNITS = {"temperature": "°C", "humidity": "%", "wind_speed": "km/h"}
MEASURES = tuple(UNITS)
FIELDS = ("date",) + MEASURES

# Columns of a cleaned observation, in order: the typed fields, then pass-through keys.
CLEAN_COLUMNS = ("date", "temperature", "humidity", "wind_speed", "station_id", "source_file", "line_no")


def _unit_pattern(unit: str, unicode_space: bool) -> str:
    space = ASCII_SPACE + (r"\x{A0}" if unicode_space else "")
    return f"[{space}]*\\Q{unit}\\E"


def typed_fields(unicode_space: bool = False) -> dict[str, Column]:
    """The typed value of each observation field, as expressions over the raw text columns.

    ``unicode_space=True`` also removes a no-break space before a unit, which the default
    keeps (and which therefore makes such a value unreadable).
    """
    out = {"date": parse_timestamp(F.col("date"))}
    for name, unit in UNITS.items():
        out[name] = parse_float(F.regexp_replace(F.col(name), _unit_pattern(unit, unicode_space), ""))
    return out


def with_parsed(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace (or add) the columns ``exprs`` names, computing them once per row.

    The values come out of a one-element ``inline`` generator. A later filter on them then
    stays above the generator instead of being pushed below it with the parsing expressions
    copied into its condition. Filters on the other columns still reach the scan.
    """
    others = [c for c in df.columns if c not in exprs]
    packed = F.struct(*[v.alias(k) for k, v in exprs.items()])
    out = df.select(*others, F.inline(F.array(packed)))
    return out.select(*df.columns, *[k for k in exprs if k not in df.columns])


def type_observations(raw: DataFrame, unicode_space: bool = False) -> DataFrame:
    """Replace the four text fields with typed values, in place, keeping every row.

    Each field is parsed once per row, even under a later completeness filter (see
    ``with_parsed``).
    """
    return with_parsed(raw, typed_fields(unicode_space))


def with_typed(raw: DataFrame, prefix: str = "t_") -> DataFrame:
    """Keep the raw text fields and add their typed values as ``<prefix><field>`` columns,
    each parsed once per row (see ``type_observations``)."""
    return with_parsed(raw, {prefix + k: v for k, v in typed_fields().items()})


def is_complete(cols=FIELDS) -> Column:
    """True when none of ``cols`` is NULL or NaN (infinities count as usable)."""
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if name != "date":
            cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete(df: DataFrame, cols=FIELDS) -> DataFrame:
    """Drop a row if any of ``cols`` is NULL or NaN. Only the named columns are checked, so
    extra pass-through columns never cause a drop."""
    return df.na.drop(how="any", subset=list(cols))


def clean_observations(raw: DataFrame, unicode_space: bool = False) -> DataFrame:
    """Typed, complete observations: one row per kept raw line, repeats kept.

    Pass-through keys (``station_id``, ``source_file``, ``line_no``) follow the typed
    fields when the input has them.
    """
    typed = drop_incomplete(type_observations(raw, unicode_space))
    return typed.select(*[c for c in CLEAN_COLUMNS if c in raw.columns])


def clean_with_ingest(raw: DataFrame) -> DataFrame:
    """Cleaned observations that keep ``ingested_at``, for jobs that order by landing time."""
    typed = drop_incomplete(type_observations(raw))
    return typed.select(*CLEAN_COLUMNS, "ingested_at")


def row_audit(raw: DataFrame) -> DataFrame:
    """Rows read and rows kept by cleaning, counted in one pass over the input."""
    typed = type_observations(raw)
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_complete()).alias("rows_kept"),
    )


def null_causes(raw: DataFrame) -> DataFrame:
    """For each field: values missing in the source, unreadable, NaN, and parsed.

    One aggregation computes all sixteen counts (partial counts are combined before the
    single-row result), then ``stack`` turns them into one row per field.
    """
    aggs = []
    for name in FIELDS:
        raw_c, val = F.col(name), F.col(f"t_{name}")
        nan = F.lit(False) if name == "date" else F.isnan(val)
        aggs += [
            F.count_if(raw_c.isNull()).alias(f"{name}__raw_null"),
            F.count_if(raw_c.isNotNull() & val.isNull()).alias(f"{name}__unparsed"),
            F.count_if(val.isNotNull() & nan).alias(f"{name}__nan"),
            F.count_if(val.isNotNull() & ~nan).alias(f"{name}__parsed"),
        ]
    counts = with_typed(raw).agg(*aggs)
    args = ", ".join(
        f"'{n}', `{n}__raw_null`, `{n}__unparsed`, `{n}__nan`, `{n}__parsed`" for n in FIELDS
    )
    return counts.selectExpr(f"stack({len(FIELDS)}, {args}) as (field, raw_null, unparsed, nan, parsed)")


def reject_reason() -> Column:
    """The first field (date, temperature, humidity, wind_speed) whose typed value is NULL or
    NaN, or NULL when the row is complete. Evaluated over typed columns named ``t_<field>``."""
    expr = None
    for name in reversed(FIELDS):
        c = F.col(f"t_{name}")
        bad = c.isNull() if name == "date" else (c.isNull() | F.isnan(c))
        expr = F.when(bad, F.lit(name)).otherwise(expr) if expr is not None else F.when(bad, F.lit(name))
    return expr


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared and NULLs equal.

    A hash aggregate over the whole row: copies inside a partition collapse before the
    shuffle, so a file that landed twice costs one extra map-side lookup, not a shuffle row.
    """
    return df.distinct()
