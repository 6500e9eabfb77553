"""Scalar column expressions.

Every function here returns a ``Column`` made of Spark built-ins, so it runs inside
whole-stage codegen with no Python in the data path. Functions that read or print
times assume the session time zone is UTC; ``orgscope.session.use_utc`` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed from a handle: Unicode white space plus the
# information separators U+001C to U+001F, which Python's str.strip also removes.
HANDLE_STRIP = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_handle(url: Column | str) -> Column:
    """The account handle of a registry URL.

    The text after the last '/', lower-cased, then stripped of outer white space.
    A query string stays, a trailing slash gives '' and a null URL gives ''.
    """
    last = F.substring_index(F.coalesce(_col(url), F.lit("")), "/", -1)
    return F.regexp_replace(F.lower(last), HANDLE_STRIP, "")


def license_name(license_obj: Column | str) -> Column:
    """The name inside an optional licence object; null when there is no licence."""
    return _col(license_obj).getField("name")


def parse_timestamp(text: Column | str) -> Column:
    """The instant named by stored or API time text, or null.

    Accepts '2024-02-09 22:10:46+00:00', '2024-02-09T22:10:46Z' and text with no
    offset (read in the session zone, UTC). 'None', '' and anything unparsable give
    null instead of failing under ANSI mode, as does text without a date, which Spark
    would otherwise take for a time of the current day.
    """
    c = _col(text)
    return F.when(c.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(c))


def format_timestamp(ts: Column | str) -> Column:
    """Render an instant as 'yyyy-MM-dd HH:mm:ss+00:00' (UTC session).

    Whole seconds print exactly in that form; a time with a fraction keeps its
    microseconds so that text written by this function parses back to the same
    instant.
    """
    c = _col(ts)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ssxxx")
    frac = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    return F.when(F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(frac)


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(month: Column | str) -> Column:
    """A month as 'yyyy-MM'."""
    return F.date_format(_col(month), "yyyy-MM")


def topics_text(topics: Column | str) -> Column:
    """Render a topic array as catalog text: ['a', 'b'], or [] when empty; null stays null."""
    c = _col(topics)
    quoted = F.transform(c, lambda t: F.concat(F.lit("'"), t, F.lit("'")))
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    )


def topics_from_text(text: Column | str) -> Column:
    """Parse catalog topic text back into an array, taking every character between the quotes as it is."""
    c = _col(text)
    topics = F.split(F.substring(c, F.lit(3), F.length(c) - 4), "', '")
    return F.when(c == "[]", F.array().cast("array<string>")).when(c.startswith("['") & c.endswith("']"), topics)


def is_json_array(body: Column | str) -> Column:
    """True when the text is one complete JSON array; false for null, objects, cut-off text or two arrays in a row."""
    c = _col(body)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_array_length(c).isNotNull() & alone, F.lit(False)) & F.rtrim(c, F.lit(" \t\r\n")).endswith("]")


def homepage_host(homepage: Column | str) -> Column:
    """Lower-cased host of a homepage URL.

    The text after the first '://' (or the whole text when there is no scheme),
    up to the next '/', '?', '#' or ':'.
    """
    c = _col(homepage)
    pos = F.instr(c, "://")
    rest = F.when(pos > 0, F.substr(c, pos + F.lit(3))).otherwise(c)
    return F.lower(F.regexp_extract(rest, r"^[^/?#:]*", 0))


def name_words(name: Column | str) -> Column:
    """The non-empty words of a lower-cased repository name split on '-', '_' and '.'."""
    parts = F.split(F.lower(_col(name)), r"[-_.]")
    return F.filter(parts, lambda w: w != "")


def name_family(name: Column | str) -> Column:
    """Lower-cased text of a name before its first '-' or '_' (the whole name if neither)."""
    return F.lower(F.regexp_extract(_col(name), r"^[^-_]*", 0))


def whole_word_pattern(term: str) -> str:
    """A Java regex matching ``term`` as a whole word, ignoring case.

    Words are maximal runs of Unicode letters and digits.
    """
    return r"(?iu)(?<![\p{L}\p{Nd}])" + "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E" + r"(?![\p{L}\p{Nd}])"
