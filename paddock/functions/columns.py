"""Scalar column helpers used by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "with_lineage", "race_timestamp", "full_name", "lap_time_ms",
    "race_bucket", "composite_key", "split_part", "score_from_position",
    "date_to_text", "move_column_last",
]


def with_lineage(df: DataFrame, data_source: str,
                 ingestion_date: Column | None = None) -> DataFrame:
    """Stamp batch constants: the source label and the load instant.

    ``file_date`` is kept from the row, since it names the drop that wrote
    it.  The load instant defaults to the query's current timestamp.
    """
    stamp = ingestion_date if ingestion_date is not None else F.current_timestamp()
    return df.withColumns({"data_source": F.lit(data_source),
                           "ingestion_date": stamp.cast("timestamp")})


def race_timestamp(date_col: str | Column, time_col: str | Column) -> Column:
    """Race start instant: a date plus ``HH:mm:ss`` read in UTC.

    The zone is spelt into the parsed text, so the result does not depend
    on the session time zone.  Unparsable times (``\\N``, ``TBC``) give NULL
    instead of failing under ANSI mode.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    text = F.concat(d.cast("string"), F.lit(" "), t, F.lit(" +00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss xxx"))


def full_name(name_struct: str | Column) -> Column:
    """``forename surname`` exactly as given; NULL if either part is NULL."""
    s = F.col(name_struct) if isinstance(name_struct, str) else name_struct
    return F.concat(s.getField("forename"), F.lit(" "), s.getField("surname"))


def lap_time_ms(text: str | Column) -> Column:
    """Read ``m:ss.SSS`` as milliseconds; ``\\N``, empty or other text is NULL."""
    t = F.col(text) if isinstance(text, str) else text
    pattern = r"^(\d+):(\d{2})\.(\d{3})$"
    minutes = F.regexp_extract(t, pattern, 1).try_cast("long")
    seconds = F.regexp_extract(t, pattern, 2).try_cast("long")
    millis = F.regexp_extract(t, pattern, 3).try_cast("long")
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(t.rlike(pattern) & (minutes < 30000), total).cast("int")


def race_bucket(race_id: str | Column, width: int) -> Column:
    """Range bucket of a race id: ``race_id div width``."""
    r = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.floor(r / F.lit(width)).cast("long")


def composite_key(*cols: str | Column, sep: str = "-") -> Column:
    """Separator-joined text key; NULL parts are skipped."""
    return F.concat_ws(sep, *[F.col(c) if isinstance(c, str) else c for c in cols])


def split_part(text: str | Column, sep_regex: str, index: int) -> Column:
    """Zero-based piece of a split; NULL when the piece does not exist."""
    t = F.col(text) if isinstance(text, str) else text
    return F.get(F.split(t, sep_regex, -1), index)


def score_from_position(position: str | Column, base: int = 11) -> Column:
    """Comparable score across eras: ``base - position``."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(base) - p).cast("int")


def date_to_text(d: str | Column, pattern: str = "dd-MM-yyyy") -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, pattern)


def move_column_last(df: DataFrame, column: str) -> DataFrame:
    """Put one column last, as partitioned writes expect."""
    return df.select(*[c for c in df.columns if c != column], column)
