"""Regex vocabulary for parsing a question into a request with a measure, a breakdown and filters.

A question is tokenized into known phrases, trying the longest phrase kinds first. Any unrecognized word marks the
question as unclear, so that it is never answered based on a partial parse.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label, make_struct
from tillbook.model import SOURCES
from tillbook.plans.assistant.dates import (
    NUMBER_PATTERN,
    PERIOD_PATTERN,
    extract_number,
    parse_period,
)

# Replaces a site or item name in the question text.
ENTITY_PLACEHOLDER = "@"

# Regex patterns keyed by canonical request value.
_MEASURE_PATTERNS = {
    "peak_hour": r"(?:peak|busiest) hours?",
    "average": r"average (?:order|ticket|check)(?: value| size)?|order value",
    "units": r"(?:how many |number of )?(?:units|quantity)|items sold|how many (?:items|dishes)",
    "orders": r"order count|(?:number of|how many)(?= (?:\S+ ){0,3}(?:orders|voids|cancellations)\b)|(?<=about )orders",
    "tax": r"(?:sales )?tax(?:es)?",
    "tips": r"(?:guests )?tips?|propinas?",
    "commission": r"commissions?(?: paid| did we pay)?",
    "revenue": r"revenue|sales|takings|vendimos|ventas",
}
# Fallbacks, used only when the question has no explicit measure.
_IMPLIED_MEASURE_PATTERNS = {
    "units": rf"selling|sellers?|how many {ENTITY_PLACEHOLDER}|worth its place(?: on the menu)?",
    "revenue": r"how much|how did|cuánto",
    "orders": r"orders|so many|popular|busiest|pedidos",
}
_BREAKDOWN_PATTERNS = {
    "hour": r"hourly|hours?(?: of (?:the )?day)?",
    "weekday": r"weekdays?|days? of (?:the )?week",
    "day": r"daily|days?|over time|trends?",
    "week": r"weekly|weeks?",
    "month": r"monthly|months?",
    "item": r"items?|dish(?:es)?|products?",
    "category": r"categor(?:y|ies)",
    "payment": r"payment (?:method|type)s?",
    "method": r"fulfill?ment(?: (?:method|type)s?)?",
    "channel": r"channels?|sources?",
    "city": r"city|cities",
    "site": r"locations?|sites?",
}
_IMPLIED_BREAKDOWN_PATTERNS = {
    "week": r"worth its place",
    "day": r"\b(?:plot|graph)\b.*\bsince\b",
    "site": r"^why\b",
}
_STATUS_PATTERNS = {
    "voided": r"void(?:s|ed)?",
    "cancelled": r"cancell?(?:ed|ations?)",
    "deleted": r"deleted",
}
_RANK_PATTERNS = {
    "top": r"top|best|highest|most",
    "bottom": r"bottom|worst|lowest|least|fewest|stop(?= selling)",
}
FILTER_PATTERNS = {
    "payment": {
        "CARD": r"cards?|tarjeta",
        "CASH": r"cash|efectivo",
        "WALLET": r"wallets?",
    },
    "method": {
        "DELIVERY": r"deliver(?:y|ies)",
        "PICKUP": r"pick ?up|take ?(?:out|away)",
        "DINE_IN": r"dine ?in",
    },
    "channel": {source: source for source in SOURCES},
}
_SITE_KIND_PATTERNS = {
    kind: f"{kind}s?" for kind in ("downtown", "airport", "mall", "university")
}
_STOP_WORDS = """
    a about across again against all an and are at be between break bring brings but by came can chart collect collected
    come compare could did do does down during each en every for from generates get give good gracias graph great had
    has have hello helps hey hi how i in instead is it just list look make me morning my need now of on one only
    our per please plot question quick s same see sell should show so sold still take tell thank thanks that the there
    through to total us versus via vs was we were what which why with you
""".split()


def _combine_patterns(*pattern_maps: Mapping[str, str]) -> str:
    return f"(?:{'|'.join(pattern for patterns in pattern_maps for pattern in patterns.values())})"


_FILTER_VALUE_PATTERN = rf"(?:paid (?:by|in|with) )?{_combine_patterns(*FILTER_PATTERNS.values())}\b(?: payments?)?"
_NEGATION_PATTERN = r"excluding|without|not counting|leaving out|other than|except(?: for)?|apart from|all (?:\w+ ){0,2}but|not"
_PATTERNS_BY_KIND = {
    "period": PERIOD_PATTERN,
    "dropped": rf"(?:{_NEGATION_PATTERN}) {_FILTER_VALUE_PATTERN}(?: orders)?(?: (?:and |or )?{_FILTER_VALUE_PATTERN}(?: orders)?)*+",
    "kept": _FILTER_VALUE_PATTERN,
    "measure": _combine_patterns(_MEASURE_PATTERNS),
    "hint": _combine_patterns(_IMPLIED_MEASURE_PATTERNS),
    "status": _combine_patterns(_STATUS_PATTERNS),
    "site_kind": rf"{_combine_patterns(_SITE_KIND_PATTERNS)}(?: (?:location|site)s?)?",
    "drinks": r"(?:beverage|drink|bebida)s?",
    "breakdown": rf"(?<!\bon )(?:{_combine_patterns(_BREAKDOWN_PATTERNS)})",
    "rank": _combine_patterns(_RANK_PATTERNS),
    "count": rf"(?<=top |best |worst |bottom |which |the ){NUMBER_PATTERN}",
    "filler": "|".join([ENTITY_PLACEHOLDER, *_STOP_WORDS]),
    "unread": r"\S+",
}
_PHRASE_PATTERN = "|".join(
    rf"({pattern})(?!\S)" for pattern in _PATTERNS_BY_KIND.values()
)
_GREETING_PATTERN = r"(?:(?:hi|hello|hey|good morning|quick one) )*+"
_FOLLOW_UP_PATTERN = (
    rf"^{_GREETING_PATTERN}(?:same|again|and|but|now|only|just|\w+ about|break that)\b"
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and join its words with single spaces. Hyphens are preserved only in dates."""
    return F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\d{4}-\d\d-\d\d|\w+"), 0), " "
    )


def extract_phrases(text: Column | str, kind: str) -> Column:
    """Extract the distinct phrases of the given kind from normalized text."""
    matches = F.regexp_extract_all(
        text, F.lit(_PHRASE_PATTERN), list(_PATTERNS_BY_KIND).index(kind) + 1
    )
    return F.array_distinct(F.array_remove(matches, ""))


def extract_all_phrases(text: Column | str) -> Column:
    """Return a struct with one array of phrases per kind, excluding filler words."""
    return make_struct(
        **{
            kind: extract_phrases(text, kind)
            for kind in _PATTERNS_BY_KIND
            if kind != "filler"
        }
    )


def is_follow_up(text: Column) -> Column:
    """Return whether the question is a follow-up that modifies an earlier one."""
    return text.rlike(_FOLLOW_UP_PATTERN)


def contains_thanks(text: Column) -> Column:
    """Return whether the text contains a thank-you phrase, with or without a question."""
    return text.rlike(r"\b(?:thanks?|gracias|that helps)\b")


def _null_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def _match_canonical_values(phrases: Column, patterns: Mapping[str, str]) -> Column:
    """Return the canonical values whose pattern matches any of the phrases, or null if none match."""
    text = F.array_join(phrases, ", ")
    matches = (
        F.when(text.rlike(rf"(?U)\b(?:{pattern})(?!\w)"), value)
        for value, pattern in patterns.items()
    )
    return _null_if_empty(F.array_compact(F.array(*matches)))


def _canonicalize_phrases(
    phrases: Column, patterns: Mapping[str, str], otherwise: str | None = None
) -> Column:
    def canonicalize(phrase: Column) -> Column:
        conditions = {
            value: phrase.rlike(f"^(?:{pattern})$")
            for value, pattern in patterns.items()
        }
        return first_matching_label(conditions).otherwise(otherwise)

    return F.array_distinct(F.transform(phrases, canonicalize))


def parse_request(
    text: Column, phrases: Column, sites: Column, items: Column, today: Column
) -> Column:
    """Build a request struct from a question's ``extract_all_phrases`` output and the sites and items it mentions.

    Unspecified fields are null. The whole request is null if the question contains an unrecognized word, or more than
    one measure, breakdown, status, ranking or count.
    """
    # 'number of' (orders) and 'stop' (selling) match only with their surrounding words, so they need a default here.
    measures = _canonicalize_phrases(
        phrases["measure"], _MEASURE_PATTERNS, otherwise="orders"
    )
    ranks = _canonicalize_phrases(phrases["rank"], _RANK_PATTERNS, otherwise="bottom")
    breakdowns = _canonicalize_phrases(phrases["breakdown"], _BREAKDOWN_PATTERNS)
    statuses = _canonicalize_phrases(phrases["status"], _STATUS_PATTERNS)
    implied_breakdown = first_matching_label(
        {
            breakdown: text.rlike(pattern)
            for breakdown, pattern in _IMPLIED_BREAKDOWN_PATTERNS.items()
        }
    )
    is_singular_ranking = (F.size(ranks) > 0) & F.exists(
        phrases["breakdown"], lambda phrase: ~phrase.rlike(r"s\b|ly$")
    )
    layout = make_struct(
        by=F.ifnull(F.get(breakdowns, 0), implied_breakdown),
        count=F.ifnull(
            extract_number(F.get(phrases["count"], 0)), F.when(is_singular_ranking, 1)
        ),
        rank=F.get(ranks, 0),
    )
    metric = make_struct(measure=F.get(measures, 0), status=F.get(statuses, 0))
    request = make_struct(
        figure=F.when(F.size(measures) + F.size(statuses) > 0, metric),
        hint=F.get(
            _match_canonical_values(phrases["hint"], _IMPLIED_MEASURE_PATTERNS), 0
        ),
        layout=F.when(
            F.coalesce(
                layout["by"], layout["rank"], F.get(phrases["count"], 0)
            ).isNotNull(),
            layout,
        ),
        periods=_null_if_empty(
            F.sort_array(
                F.transform(
                    phrases["period"], lambda phrase: parse_period(phrase, today)
                )
            )
        ),
        **{
            name: _match_canonical_values(phrases["kept"], patterns)
            for name, patterns in FILTER_PATTERNS.items()
        },
        **{
            f"not_{name}": _match_canonical_values(phrases["dropped"], patterns)
            for name, patterns in FILTER_PATTERNS.items()
        },
        site=_null_if_empty(sites),
        kind=_match_canonical_values(phrases["site_kind"], _SITE_KIND_PATTERNS),
        dish=_null_if_empty(items),
        drinks=F.when(F.size(phrases["drinks"]) > 0, True),
    )
    is_unambiguous = (
        F.greatest(
            *map(F.size, (measures, breakdowns, statuses, ranks, phrases["count"]))
        )
        <= 1
    )
    return F.when(is_unambiguous & (F.size(phrases["unread"]) == 0), request)
