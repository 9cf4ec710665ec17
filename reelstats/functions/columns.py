"""Column expressions shared by the analyses.

All of them are built from ``pyspark.sql.functions`` and run inside the JVM
with whole-stage code generation; none of them needs Python at run time.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year: an opening parenthesis, exactly four ASCII digits and a
# closing parenthesis, anywhere in the title.  Java's \d is ASCII-only.
YEAR_PATTERN = r"\((\d{4})\)"

# The catalog's placeholder for a movie without genres.
NO_GENRES = "(no genres listed)"

# Characters that may not touch a searched word: letters and decimal digits of
# any script, the underscore, and accents written as characters of their own.
_WORD_CHARS = r"\p{L}\p{Nd}_\p{Mn}"

SECONDS_PER_DAY = 86400


def genre_pieces(genres: Column | str = "genres") -> Column:
    """The pieces of a pipe-separated genres text, in order.

    Empty pieces and repeats are kept ('A||B' has three pieces, 'Drama|' two);
    a NULL text gives a NULL array.
    """
    return F.split(_col(genres), r"\|", -1)


def genre_count(genres: Column | str = "genres") -> Column:
    """Number of genre pieces, NULL for NULL genres (never -1)."""
    return F.array_size(genre_pieces(genres))


def movie_genre_set(genres: Column | str = "genres") -> Column:
    """Distinct non-empty genres of a movie, without the placeholder."""
    return F.array_distinct(F.filter(
        genre_pieces(genres),
        lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES))))


def has_release_year(title: Column | str = "title") -> Column:
    return _col(title).rlike(YEAR_PATTERN)


def year_label(title: Column | str = "title") -> Column:
    """First '(dddd)' of the title with its parentheses; '' when there is none."""
    return F.regexp_extract(_col(title), YEAR_PATTERN, 0)


def release_year(title: Column | str = "title") -> Column:
    """Release year from the first '(dddd)' of the title, NULL when there is none."""
    digits = F.regexp_extract(_col(title), YEAR_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def word_pattern(word: str) -> str:
    """Java regex matching ``word`` in any letter case as a whole word.

    The word may not be touched by a letter, digit or underscore of any script:
    'dark comedy' and 'COMEDY-drama' contain 'comedy'; 'tragicomedy',
    'comedy_club' and 'écomedy' do not.  An accent that is a character of its own
    belongs to what it follows, so one after a blank does not count.
    """
    if not word:
        raise ValueError("the searched word must not be empty")
    return (rf"(?iu)(^|[^{_WORD_CHARS}])\p{{Mn}}*" + re.escape(word)
            + rf"($|[^{_WORD_CHARS}])")


def contains_word(text: Column | str, word: str) -> Column:
    """True when ``text`` contains ``word`` as a whole word; NULL text never matches."""
    c = _col(text)
    return F.coalesce(c.rlike(word_pattern(word)), F.lit(False))


_DATE_TEXT = re.compile(r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$")


def parse_date_text(text: str) -> dt.date:
    """Parse month/day/year text ('3/5/2012' or '03/05/2012').

    Impossible dates such as '02/30/2012' raise ``ValueError``.
    """
    m = _DATE_TEXT.match(text or "")
    if not m:
        raise ValueError(f"expected a month/day/year date, got {text!r}")
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"impossible date {text!r}: {exc}") from None


def midnight_epoch(text: str, tz: str = "UTC") -> int:
    """Epoch seconds of midnight at the start of a month/day/year date.

    ``tz`` names the zone whose midnight is meant; the default is UTC.
    """
    day = parse_date_text(text)
    if tz == "UTC":
        return calendar.timegm(day.timetuple())
    from zoneinfo import ZoneInfo
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)).timestamp())


def date_text_to_epoch(text: Column | str) -> Column:
    """Month/day/year text to epoch seconds at midnight UTC, as a column.

    Leading zeros are optional.  A text that is not a real date raises an
    error, whatever the session's ANSI setting; NULL stays NULL.
    """
    c = _col(text)
    parsed = F.try_to_date(c, "M/d/yyyy")
    return (F.when(c.isNull(), F.lit(None).cast("long"))
             .when(parsed.isNull(),
                   F.raise_error(F.concat(F.lit("impossible date: "), c)).cast("long"))
             .otherwise(F.unix_date(parsed).cast("long") * F.lit(SECONDS_PER_DAY)))


def epoch_day(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def epoch_month(ts: Column | str = "timestamp") -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(epoch_day(ts), "month")


def epoch_year(ts: Column | str = "timestamp") -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(epoch_day(ts))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
