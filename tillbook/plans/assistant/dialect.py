"""Translate PostgreSQL syntax in dashboard statements to Spark SQL.

Translation uses text substitution and leaves parsing to Spark. Constructs that Spark would accept with different
semantics are either rewritten or rejected with ``UnsupportedSqlError``.
"""

import re

LITERAL_PATTERN = r"'[^']*+(?:''[^']*+)*+'"
QUOTED_IDENTIFIER_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|`[^`]*+`'
COMMENT_PATTERN = r"--[^\r\n]*|/\*[\s\S]*?\*/"

# PostgreSQL types, date fields and to_char patterns, mapped to their Spark equivalents.
_TYPE_MAPPING = {
    "text": "string",
    "varchar": "string",
    "json": "string",
    "jsonb": "string",
    "numeric": "decimal(28,8)",
    "decimal": "decimal(28,8)",
    "double precision": "double",
    "float": "double",
    "float8": "double",
    "int4": "int",
    "int8": "bigint",
    "timestamptz": "timestamp",
}
_DATE_FIELDS = {
    "dow": "(dayofweek({}) - 1)",
    "isodow": "(weekday({}) + 1)",
    "epoch": "CAST({} AS decimal(24,6))",
}
_NUMERIC_DATE_FORMATS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "MM": "MM",
    "DDD": "DDD",
    "DD": "dd",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    "Q": "Q",
}
_TEXT_DATE_FORMATS = {
    "MONTH": "MMMM",
    "MON": "MMM",
    "DAY": "EEEE",
    "DY": "EEE",
    "AM": "a",
    "PM": "a",
}
# Functions that exist in both dialects but behave differently when given more than one argument.
_INCOMPATIBLE_FUNCTIONS = (
    "ltrim",
    "rtrim",
    "regexp_replace",
    "to_date",
    "to_timestamp",
    "to_number",
)

_TYPE_PATTERN = rf"({'|'.join(_TYPE_MAPPING)})\b(?!\s*\()"
_INTEGER_TYPE_PATTERN = r"(smallint|integer|int|bigint)\b"
_DATE_FORMAT_TOKEN_PATTERN = rf'"([^"]*)"|(FM)?({"|".join([*_TEXT_DATE_FORMATS, *_NUMERIC_DATE_FORMATS])}|ID)|([^a-z"]+)|.'
_ORDER_BY_END_PATTERN = (
    r"\b(?:LIMIT|OFFSET|(?:ROWS|RANGE)\s+(?:BETWEEN|UNBOUNDED|CURRENT|\d+))\b"
)
_SORT_ITEM_PATTERN = rf"(?:(?!{_ORDER_BY_END_PATTERN})[^,])++"
_REWRITTEN_FUNCTIONS = (
    "to_char",
    "concat",
    "log",
    "date_part",
    "extract",
    "cast",
    *_INCOMPATIBLE_FUNCTIONS,
)
_INNERMOST_CALL_PATTERN = re.compile(
    rf"(?:\b({'|'.join(_REWRITTEN_FUNCTIONS)})\s*)?\(([^()]*)\)", re.IGNORECASE
)
_PLACEHOLDER_PATTERN = re.compile(r'"(\d+)"')


class UnsupportedSqlError(ValueError):
    """Raised when a SQL construct cannot be translated with its PostgreSQL semantics."""


class Statement:
    """A SQL statement whose ``code`` has comments stripped and literals and quoted ``names`` replaced by placeholders."""

    def __init__(self, text: str):
        self._literals: list[str] = []
        self.names: list[str] = []
        self.code = (
            re.sub(
                f"{LITERAL_PATTERN}|{QUOTED_IDENTIFIER_PATTERN}|{COMMENT_PATTERN}",
                self._mask,
                text,
            )
            .strip()
            .rstrip("; \t\r\n")
        )

    def _literal(self, value: str) -> str:
        self._literals.append(value)
        return f"'{len(self._literals) - 1}'"

    def _mask(self, match: re.Match) -> str:
        quote, content = match[0][0], match[0][1:-1]
        if quote == "'":
            return self._literal(content.replace("''", "'"))
        if quote in '"`':
            self.names.append(content.replace('""', '"'))
            return f"`{len(self.names) - 1}`"
        return " "

    def _unmask(self, match: re.Match) -> str:
        if match[1] == "`":
            return "`" + self.names[int(match[2])].replace("`", "``") + "`"
        return (
            " '"
            + self._literals[int(match[2])]
            .replace("\\", "\\\\")
            .replace("'", "\\u0027")
            + "'"
        )

    def _json_path(self, match: re.Match) -> str:
        path = "".join(
            f"['{self._literals[int(index)]}']"
            for index in re.findall(r"'(\d+)'", match[2])
        )
        return f"get_json_object({match[1]}, {self._literal('$' + path)})"

    def _date_part(self, value: str, token: re.Match) -> str:
        if not token[3]:
            if token[1] is None and token[4] is None:
                raise UnsupportedSqlError(
                    f"The to_char pattern at {token.string[token.start() :]!r} is not supported."
                )
            return self._literal(token[1] or token[4] or "")
        fill_mode = token[2]
        format_code = token[3].upper()
        if format_code == "ID":
            return _DATE_FIELDS["isodow"].format(value)
        if format_code in _NUMERIC_DATE_FORMATS:
            numeric_expr = f"date_format({value}, {self._literal(_NUMERIC_DATE_FORMATS[format_code])})"
            return f"int({numeric_expr})" if fill_mode else numeric_expr
        case_function = (
            "upper"
            if token[3].isupper()
            else "lower" if token[3].islower() else "initcap"
        )
        text_expr = f"{case_function}(date_format({value}, {self._literal(_TEXT_DATE_FORMATS[format_code])}))"
        return (
            f"rpad({text_expr}, 9)"
            if format_code in ("MONTH", "DAY") and not fill_mode
            else text_expr
        )

    def _text_of(self, argument: str) -> str:
        """Return the argument's value if it is a string literal, otherwise an empty string."""
        literal = re.fullmatch(r"\s*'(\d+)'\s*", argument)
        return self._literals[int(literal[1])] if literal else ""

    def _call(self, name: str, inner_sql: str) -> str:
        """Rewrite a function call or parenthesized expression whose nested parentheses are already placeholders."""
        function = name.lower()
        arguments = inner_sql.split(",")
        if function in _INCOMPATIBLE_FUNCTIONS and len(arguments) > 1:
            raise UnsupportedSqlError(
                f"{name} with more than one argument is not supported."
            )
        if function == "to_char":
            tokens = list(
                re.finditer(
                    _DATE_FORMAT_TOKEN_PATTERN,
                    self._text_of(arguments[-1]),
                    re.IGNORECASE,
                )
            )
            if not any(token[3] for token in tokens):
                raise UnsupportedSqlError(
                    "to_char is supported only with a literal pattern for a date or time."
                )
            return f"concat({', '.join(self._date_part(arguments[0], token) for token in tokens)})"
        if function == "concat":
            return f"concat_ws({self._literal('')}, {', '.join(f'string({argument})' for argument in arguments)})"
        if function == "log" and len(arguments) == 1:
            return f"log10({inner_sql})"
        if (
            function == "date_part"
            and (field := self._text_of(arguments[0]).lower()) in _DATE_FIELDS
        ):
            return _DATE_FIELDS[field].format(arguments[-1])
        if function == "extract" and (
            match := re.match(
                rf"(?is)\s*({'|'.join(_DATE_FIELDS)})\s+FROM\b(.*)", inner_sql
            )
        ):
            return _DATE_FIELDS[match[1].lower()].format(match[2])
        if function == "cast" and (
            match := re.fullmatch(
                rf"(?is)(.*)\bAS\s+{_INTEGER_TYPE_PATTERN}\s*", inner_sql
            )
        ):
            return f"CAST(CAST({match[1]} AS decimal(38,0)) AS {match[2]})"
        return f"{name}({_with_null_ordering(inner_sql)})"

    def _rewrite_calls(self, sql: str) -> str:
        """Rewrite calls from the innermost parentheses outwards, at any nesting depth."""
        rewritten_calls = []

        def replace_with_placeholder(match: re.Match) -> str:
            rewritten_calls.append(
                expand_placeholders(self._call(match[1] or "", match[2]))
            )
            return f'"{len(rewritten_calls) - 1}"'

        def expand_placeholders(text: str) -> str:
            return _PLACEHOLDER_PATTERN.sub(
                lambda match: rewritten_calls[int(match[1])], text
            )

        while _INNERMOST_CALL_PATTERN.search(sql):
            sql = _INNERMOST_CALL_PATTERN.sub(replace_with_placeholder, sql)
        return expand_placeholders(_with_null_ordering(sql))

    def for_spark(self) -> str:
        """Return the statement as Spark SQL. Integer casts go through a decimal so they round instead of truncating."""
        if "^" in self.code:
            raise UnsupportedSqlError(
                "The operator ^ is not supported; write power(a, b)."
            )
        sql = self.code
        for pattern, replacement in (
            (r"([\w.`]++)(?:::jsonb?)?((?:\s*->>?\s*'\d+')+)", self._json_path),
            (
                rf"(::\s*){_TYPE_PATTERN}|(\bAS\s+){_TYPE_PATTERN}(?=\s*\))",
                _translate_cast_type,
            ),
            (rf"::\s*{_INTEGER_TYPE_PATTERN}", r"::decimal(38,0)::\1"),
            (r"\bFETCH\s+(?:FIRST|NEXT)\s+(\d+)\s+ROWS?\s+ONLY\b", r"LIMIT \1"),
        ):
            sql = re.sub(pattern, replacement, sql, flags=re.IGNORECASE)
        return re.sub(r"(['`])(\d+)\1", self._unmask, self._rewrite_calls(sql))


def _translate_cast_type(cast: re.Match) -> str:
    return (cast[1] or cast[3]) + _TYPE_MAPPING[(cast[2] or cast[4]).lower()]


def _with_null_ordering(sql: str) -> str:
    """Add NULLS FIRST/LAST where unspecified so that nulls sort as the largest values, as in PostgreSQL."""

    def add_nulls_clause(sort_item: re.Match) -> str:
        last_token = "".join(sort_item[0].upper().split()[-1:])
        if last_token in ("FIRST", "LAST"):
            return sort_item[0]
        return f"{sort_item[0].rstrip()} NULLS {'FIRST' if last_token == 'DESC' else 'LAST'} "

    def rewrite_order_by(order_by: re.Match) -> str:
        return order_by[1] + re.sub(
            _SORT_ITEM_PATTERN, add_nulls_clause, order_by[2], flags=re.IGNORECASE
        )

    return re.sub(
        rf"(\bORDER\s+BY\b)({_SORT_ITEM_PATTERN}(?:,{_SORT_ITEM_PATTERN})*)",
        rewrite_order_by,
        sql,
        flags=re.IGNORECASE,
    )
