"""Session and event keys, dates and URL click ids as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
PROPERTY_TZ = "America/New_York"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def md5_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts concatenated without separator.

    Numbers are written in decimal. ``concat`` gives NULL when any part is NULL,
    so a key with a missing part is NULL (and all such rows group together).
    """
    return F.md5(F.concat(*[_c(p).cast("string") for p in parts]))


def session_key(stream_id="stream_id", device="user_pseudo_id", session_id="ga_session_id") -> Column:
    """``full_session_id``: hash of stream, device and session number."""
    return md5_key(stream_id, device, session_id)


def event_hash(device="user_pseudo_id", session_id="ga_session_id", name="event_name",
               ts="event_timestamp", bundle="event_bundle_sequence_id") -> Column:
    """Hash of device, session, original event name, timestamp (epoch micros) and bundle."""
    return md5_key(device, session_id, name, ts, bundle)


def utc_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds as a TIMESTAMP."""
    return F.timestamp_micros(_c(micros))


def utc_date(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_c(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_date(micros: Column | str, tz: str = PROPERTY_TZ) -> Column:
    """Calendar date of epoch microseconds in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone offset in force at that
    instant; the shifted microseconds divided into days give the local date
    without depending on the session time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(_c(micros)), tz))
    return utc_date(shifted)


def suffix_date(suffix: Column | str = "table_suffix") -> Column:
    """The date of a ``yyyyMMdd`` shard suffix (digits only are read)."""
    return F.to_date(F.regexp_extract(_c(suffix), r"[0-9]+", 0), "yyyyMMdd")


def regex_group(s: Column | str, pattern: str, group: int = 1) -> Column:
    """First match group, NULL (not an empty string) when nothing matches."""
    return F.nullif(F.regexp_extract(_c(s), pattern, group), F.lit(""))


def url_click_id(location: Column | str, name: str) -> Column:
    """Value of the first ``name=`` right after ``?`` or ``&``, up to the next ``&``.

    Not URL-decoded; a ``#fragment`` stays in the value. NULL if absent or empty.
    """
    return regex_group(location, rf"[?&]{name}=([^&]*)")


def url_host(location: Column | str) -> Column:
    """Text after the first ``://`` up to the first ``/``, ``?``, ``#`` or ``:``; NULL without a ``://``."""
    text = _c(location)
    return F.when(F.contains(text, F.lit("://")), F.regexp_extract(text, r"^.*?://([^/?#:]*)", 1))
