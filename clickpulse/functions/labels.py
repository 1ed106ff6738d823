"""Display labels for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def type_label(event_type: Column | str) -> Column:
    """First character upper case, the rest lower case (unlike ``initcap``,
    later words stay lower case)."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _one_decimal(percent: Column) -> Column:
    return F.format_string("%.1f%%", percent)


def share_label(percent: Column | str, minimum: float = 5.0) -> Column:
    """Slice label: one decimal and a percent sign, blank below ``minimum``."""
    p = F.col(percent) if isinstance(percent, str) else percent
    return F.when(p >= minimum, _one_decimal(p)).otherwise(F.lit(""))


def legend_label(event_type: Column | str, percent: Column | str) -> Column:
    """Legend text, never blank: ``type (x.x%)``."""
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    p = F.col(percent) if isinstance(percent, str) else percent
    return F.concat(t, F.lit(" ("), _one_decimal(p), F.lit(")"))
