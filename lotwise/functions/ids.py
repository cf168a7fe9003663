"""Document file ids.

A file id is the first run of 20 or more ASCII digits in a path.  Its last 14
digits are the publication time ``yyyyMMddHHmmss``; the digits before them
identify the auction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_ID_RE = "[0-9]{20,}"


def file_id(path: Column) -> Column:
    return F.regexp_substr(path, F.lit(FILE_ID_RE))


def file_ts(fid: Column) -> Column:
    """Publication timestamp (no zone) from the last 14 digits; null when not a real time."""
    ts = F.right(fid, F.lit(14))

    def part(pos, n):
        return F.substring(ts, pos, n).cast("int")

    # make_timestamp rolls a seconds value of 60 into the next minute; such a time is not real.
    ok = (part(13, 2) < 60) & (part(1, 4) >= 1)
    return F.when(ok, F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                               part(11, 2), part(13, 2).cast("decimal(16,6)")))


def auction_prefix(fid: Column) -> Column:
    """The file id without its 14 timestamp digits."""
    return F.when(fid.isNotNull(), F.left(fid, F.length(fid) - 14))


def decode_columns(path: Column) -> dict:
    """file_id, auction_prefix, file_ts and file_date of a path."""
    fid = file_id(path)
    ts = file_ts(fid)
    return {
        "file_id": fid,
        "auction_prefix": auction_prefix(fid),
        "file_ts": ts,
        "file_date": F.to_date(ts),
    }
