"""Parse periods in questions into UTC date ranges. A date without a year resolves to its most recent occurrence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import case_when, present, make_struct, evaluate_once

_MONTHS = "january february march april may june july august september october november december".split()
NUMBER_WORDS = """
    one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen twenty
""".split()

NUMBER_PATTERN = rf"(?:\d+|{'|'.join(NUMBER_WORDS)})\b"
_MONTH_PATTERN = (
    rf"(?:{'|'.join(_MONTHS)}|{'|'.join(month[:3] for month in _MONTHS)})\b"
)
_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_DAY = r"\d\d?(?:st|nd|rd|th)?\b"
_YEAR = r"(?: \d{4}\b(?!-))?"
_SPAN_PATTERN = "|".join(
    (
        _ISO_DATE_PATTERN,
        rf"{_MONTH_PATTERN}(?: {_DAY})?{_YEAR}",
        rf"(?:the )?{_DAY} (?:of )?{_MONTH_PATTERN}{_YEAR}",
        r"the \d\d?(?:st|nd|rd|th)(?! (?:best|worst|highest|lowest|most|least|busiest))",
        r"today|yesterday|hoy|ayer",
        r"(?:this|last) (?:week|month|year)",
        rf"(?:the )?(?:last|past) {NUMBER_PATTERN} (?:day|week)s",
        r"(?:the )?first week(?: of the year|(?! of| in))",
    )
)
PERIOD_PATTERN = "|".join(
    (
        rf"between (?:{_SPAN_PATTERN}) and (?:{_SPAN_PATTERN})",
        rf"(?:since|desde) (?:{_SPAN_PATTERN})",
        rf"(?:{_SPAN_PATTERN})(?: (?:to|until|through) (?:{_SPAN_PATTERN}))?",
    )
)


def extract_number(phrase: Column) -> Column:
    """Return the first number in a phrase, written in digits or as a word, or null if there is none."""
    token = F.regexp_extract(phrase, rf"\b{NUMBER_PATTERN}", 0)
    return F.ifnull(
        token.try_cast("long"),
        F.nullifzero(F.array_position(F.lit(NUMBER_WORDS), token)),
    )


def _date_range(start: Column, end: Column | None = None) -> Column:
    return make_struct(first=start, last=start if end is None else end)


def _parse_calendar_span(span: Column, today: Column) -> Column:
    """Parse a full or partial date into a range of one day or one month. The bounds are null if the date is invalid."""

    def extract_part(pattern: str) -> Column:
        return present(F.regexp_extract(span, pattern, 1))

    def resolve_date_range(parts: Column) -> Column:
        day = F.ifnull(parts["day"], F.lit(1))
        month = parts["month"]
        year = parts["year"]
        lookback_months = F.transform(
            F.sequence(F.lit(0), F.lit(-48)), lambda offset: F.add_months(today, offset)
        )
        matching_months = F.filter(
            lookback_months, lambda date: F.ifnull(F.month(date) == month, F.lit(True))
        )
        candidate_dates = F.transform(
            matching_months,
            lambda date: _try_make_date(F.year(date), F.month(date), day),
        )
        latest_date = F.array_max(F.filter(candidate_dates, lambda date: date <= today))
        start_date = F.when(year.isNull(), latest_date).otherwise(
            _try_make_date(year, month, day)
        )
        is_whole_month = parts["day"].isNull()
        return evaluate_once(
            start_date,
            lambda start: _date_range(
                start, F.when(is_whole_month, F.last_day(start)).otherwise(start)
            ),
        )

    month_no = F.array_position(
        F.lit([month[:3] for month in _MONTHS]),
        F.left(extract_part(rf"\b({_MONTH_PATTERN})"), F.lit(3)),
    )
    date_parts = {
        "day": extract_part(r"\b(\d\d?)(?!\d)"),
        "month": month_no,
        "year": extract_part(r"(\d{4})"),
    }
    return evaluate_once(
        make_struct(**{name: value.cast("int") for name, value in date_parts.items()}),
        resolve_date_range,
    )


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, month, day).try_cast("date")


def _parse_span(span: Column, today: Column) -> Column:
    week_start, month_start, year_start = (
        F.trunc(today, unit) for unit in ("week", "month", "year")
    )
    num_days = extract_number(span).try_cast("smallint") * F.when(
        span.endswith("weeks"), 7
    ).otherwise(1)
    return case_when(
        [
            (span.rlike(_ISO_DATE_PATTERN), _date_range(span.try_cast("date"))),
            (span.isin("today", "hoy"), _date_range(today)),
            (span.isin("yesterday", "ayer"), _date_range(today - 1)),
            (span == "this week", _date_range(week_start, today)),
            (span == "last week", _date_range(week_start - 7, week_start - 1)),
            (span == "this month", _date_range(month_start, today)),
            (
                span == "last month",
                _date_range(F.add_months(month_start, -1), month_start - 1),
            ),
            (span == "this year", _date_range(year_start, today)),
            (
                span == "last year",
                _date_range(F.add_months(year_start, -12), year_start - 1),
            ),
            (span.contains("first week"), _date_range(year_start, year_start + 6)),
            (
                span.rlike("(day|week)s$"),
                _date_range(F.date_sub(today, num_days - 1), today),
            ),
        ]
    ).otherwise(_parse_calendar_span(span, today))


def parse_period(phrase: Column, today: Column) -> Column:
    """Parse a phrase matching ``PERIOD_PATTERN`` into a struct of its ``name`` and its ``first`` and ``last`` day.

    Rolling periods such as 'the last 7 days' include ``today``.
    """

    def merge_ranges(ranges: Column) -> Column:
        end_date = F.when(phrase.rlike("^(since|desde) "), today).otherwise(
            F.try_element_at(ranges, F.lit(-1))["last"]
        )
        return make_struct(first=F.get(ranges, 0)["first"], last=end_date, name=phrase)

    spans = F.regexp_extract_all(phrase, F.lit(rf"\b(?:{_SPAN_PATTERN})\b"), 0)
    return evaluate_once(
        F.transform(spans, lambda span: _parse_span(span, today)), merge_ranges
    )
