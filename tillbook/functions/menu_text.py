"""Normalize product names and category labels.

Matching of whitespace, letters and word boundaries is Unicode-aware. Apply these functions to
distinct products or labels, not to order lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import case_when, null_to_empty, strip, evaluate_once
from tillbook.model import UNKNOWN_CATEGORY

# Menu normalization rules: known misspellings, abbreviations, words that stay lowercase inside
# a name, emoji to strip from category labels, and canonical category spellings.
MISSPELLINGS = {
    "Griled": "Grilled",
    "Chiken": "Chicken",
    "Sandwhich": "Sandwich",
    "expresso": "Espresso",
    "coffe": "Coffee",
    "Coffe": "Coffee",
    "churos": "Churros",
}
ABBREVIATIONS = {
    "dbl shot": "Double Shot",
    "dbl": "Double",
    "reg": "Regular",
    "lg": "Large",
    "sm": "Small",
}
MINOR_WORDS = ("and", "of", "the", "a", "an", "in", "on", "at", "to", "for")
CATEGORY_EMOJI = "🍔🍟🌅🍰🥤🍕🌮🍗"
CATEGORY_SPELLINGS = {"ENTREES": "Entrees", "Appitizers": "Appetizers"}

RewriteRules = list[tuple[str, str]]

_SPELLING_RULES: RewriteRules = [
    *((rf"\b{typo}\b", correction) for typo, correction in MISSPELLINGS.items()),
    (r"\s*&\s*", " and "),
    (r"\s*-\s*", " "),
    *(
        (rf"(?i)\b{abbreviation}\b", expansion)
        for abbreviation, expansion in ABBREVIATIONS.items()
    ),
    (r"(?i)(?<=\d)pcs\b", "pc"),
]
_DISH_NAME_RULES: RewriteRules = [
    (r"^Fries(?!\S)", "French Fries"),
    ("Hashbrowns", "Hash Browns"),
]
_COLA_NAME_RULES: RewriteRules = [
    (r"^Large (.*Coke.*)", "$1 Large"),
    ("Coke", "Coca Cola"),
]


def _apply_rewrite_rules(text: Column, rules: RewriteRules) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, f"(?U){pattern}", replacement)
    return text


def _title_case_word(word: Column, position: Column) -> Column:
    is_acronym = word.rlike(r"^(?=..)(?=.*\p{IsUppercase})\P{IsLowercase}+$")
    is_minor_word = (position > 0) & F.lower(word).isin(*MINOR_WORDS)
    capitalized = F.concat(
        F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
    )
    return (
        F.when(is_acronym, word)
        .when(is_minor_word, F.lower(word))
        .otherwise(capitalized)
    )


def clean_item_name(name: Column | str) -> Column:
    """Normalize a product name's spelling, abbreviations, symbols and casing; null becomes ''."""
    words = F.regexp_extract_all(
        _apply_rewrite_rules(null_to_empty(name), _SPELLING_RULES), F.lit(r"(?U)\S+"), 0
    )
    title_cased = _apply_rewrite_rules(
        F.array_join(F.transform(words, _title_case_word), " "), _DISH_NAME_RULES
    )
    return evaluate_once(
        title_cased,
        lambda text: F.when(text.contains("Coca Cola"), text).otherwise(
            _apply_rewrite_rules(text, _COLA_NAME_RULES)
        ),
    )


def clean_category(label: Column | str) -> Column:
    """Strip emoji and extra whitespace from a category label and fix its spelling; null or '' becomes 'Unknown'."""
    label = null_to_empty(label)
    stripped = strip(
        _apply_rewrite_rules(label, [(rf"[{CATEGORY_EMOJI}]\s*", ""), (r"\s+", " ")])
    )

    def fix_spelling(text: Column) -> Column:
        return case_when(
            (text == typo, correction)
            for typo, correction in CATEGORY_SPELLINGS.items()
        ).otherwise(text)

    return F.when(label == "", UNKNOWN_CATEGORY).otherwise(
        evaluate_once(stripped, fix_spelling)
    )


def variation_suffix(variation: Column, item_name: Column) -> Column:
    """Return a variation's suffix for the cleaned item name: ' Double', a piece count, ' Large' for fries, or ''."""
    piece_count = F.regexp_extract(variation, r"(?U)(\d+)\s*piece", 1)
    return (
        F.when((variation == "Double") & item_name.rlike("Burger|Espresso"), " Double")
        .when(piece_count != "", F.format_string(" %spc", piece_count))
        .when((variation == "Large") & item_name.contains("Fries"), " Large")
        .otherwise("")
    )
