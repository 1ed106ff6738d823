import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode("utf-8", "replace")
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows(df):
    out = [tuple(norm(v) for v in r) for r in df.collect()]
    return sorted(out, key=_key)


def sorted_rows(values):
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=_key)
