"""Format-preserving pseudonymization of PII in text, using only built-in Spark functions.

A value that passes its format's validation is mapped by a keyed permutation to another valid value of that format.
The mapping is deterministic across documents and collision-free, and needs no lookup table or shuffle. Anyone with
the key can reverse it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    date_add,
    date_diff,
    explode,
    floor,
    format_string,
    get,
    greatest,
    instr,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    printf,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from kerbside.llm.feistel import Feistel, bind

# The accented lower-case letters of Latin-1 that have one upper-case form.
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
# The 73,049 days from 1900 to 2099, encoded as two mixed-radix digits.
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)
NATIONAL_DIGITS = 10


@dataclass(frozen=True)
class PiiFormat:
    """A PII format, detected where ``pattern`` matches between the lookaround assertions ``before`` and ``after``.

    ``replace`` returns the pseudonym for a match, or null if the match fails validation.
    """

    name: str
    pattern: str
    replace: Callable[[Column, Feistel], Column]
    before: str = ""
    after: str = ""


def _extract_characters(text: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _interleave(separators: Column, parts: Column) -> Column:
    return array_join(
        zip_with(
            separators, parts, lambda separator, part: concat_ws("", separator, part)
        ),
        "",
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value``, in order, with those of the string ``digits``."""
    return _interleave(split(value, r"\d"), _extract_characters(digits))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _permute_digits(digits: Column, cipher: Feistel, tweak: Column) -> Column:
    return array_join(
        cipher.permute(
            _extract_characters(digits), array_repeat(lit(10), length(digits)), tweak
        ),
        "",
    )


def _permute_letters(
    text: Column, alphabets: Sequence[str], cipher: Feistel, tweak: Column
) -> Column:
    """Permute ``text``, preserving each character's alphabet and case. Characters in no alphabet are unchanged."""

    def encode_char(char: Column) -> Column:
        matching_alphabets = F.filter(
            lit(list(alphabets)), lambda alphabet: contains(alphabet, lower(char))
        )
        alphabet = coalesce(get(matching_alphabets, 0), char)
        index = greatest(instr(alphabet, lower(char)) - 1, lit(0))
        return struct(
            alphabet.alias("alphabet"),
            index.alias("place"),
            (char != lower(char)).alias("upper"),
        )

    def decode_char(encoded_char: Column, index: Column) -> Column:
        char = encoded_char["alphabet"].substr(index + 1, lit(1))
        return when(encoded_char["upper"], upper(char)).otherwise(char)

    def permute_chars(encoded: Column) -> Column:
        radices = transform(encoded["alphabet"], lambda alphabet: length(alphabet))
        return array_join(
            zip_with(
                encoded, cipher.permute(encoded["place"], radices, tweak), decode_char
            ),
            "",
        )

    return bind(transform(_extract_characters(text, "."), encode_char), permute_chars)


def _luhn_check_digit(payload: Column) -> Column:
    reversed_digits = reverse(_extract_characters(payload)).cast("array<int>")
    weighted = transform(
        reversed_digits,
        lambda d, i: when(i % 2 == 0, d * 2 + (d > 4).cast("int")).otherwise(d),
    )
    return pmod(-aggregate(weighted, lit(0), lambda total, d: total + d), lit(10)).cast(
        "string"
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Permute a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    network = digits.substr(1, 1)
    account = digits.substr(lit(2), length(digits) - 2)
    payload = concat(
        network, _permute_digits(account, cipher, concat(lit("card"), network))
    )
    pseudonym = bind(payload, lambda bound: concat(bound, _luhn_check_digit(bound)))
    return when(call_function("luhn_check", digits), _replace_digits(value, pseudonym))


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(
        _extract_characters(concat(account, country, lit("00")), r"\w"),
        lit(0),
        update_remainder,
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Permute an IBAN, preserving the country code and any bank letters and recomputing the check digits."""
    country = value.substr(1, 2)
    account = substr(value, lit(5))
    permuted = _replace_digits(
        account,
        _permute_digits(_extract_digits(account), cipher, concat(lit("iban"), country)),
    )
    pseudonym = bind(
        permuted,
        lambda bound: concat(country, _iban_check_digits(country, bound), bound),
    )
    return when(_iban_check_digits(country, account) == value.substr(3, 2), pseudonym)


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without its country code."""
    digits = _extract_digits(value)
    prefix_length = greatest(
        length(digits) - NATIONAL_DIGITS, value.startswith("+").cast("int")
    )
    national_number = _permute_digits(
        substr(digits, prefix_length + 1), cipher, lit("phone")
    )
    return _replace_digits(value, concat(left(digits, prefix_length), national_number))


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Map a valid SSN to another valid SSN: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    ranks = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = bind(
        cipher.permute(ranks, lit([898, 99, 9999]), lit("ssn")),
        lambda new: format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        ),
    )
    return when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    """Permute an IPv4 address, keeping each octet below 256 and preserving its number of digits."""
    octets = split(value, r"\.").cast("array<int>")
    lower_bounds = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    ranks = cipher.permute(
        zip_with(octets, lower_bounds, lambda octet, low: octet - low),
        radices,
        lit("ip"),
    )
    return when(
        array_max(octets) < 256,
        array_join(zip_with(ranks, lower_bounds, lambda a, b: a + b), "."),
    )


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Permute a ``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``MM/dd/yyyy`` date, consistently across all three formats."""
    parts = split(value, r"\D").cast("array<int>")
    is_iso = value.contains("-")
    is_dotted = value.contains(".")
    year = when(is_iso, parts[0]).otherwise(parts[2])
    month = when(is_iso | is_dotted, parts[1]).otherwise(parts[0])
    day = when(is_iso, parts[2]).when(is_dotted, parts[0]).otherwise(parts[1])
    epoch = lit(FIRST_DAY).cast("date")
    low_radix = DAY_RADICES[1]

    def format_date(date: Column) -> Column:
        template = when(is_iso, "%1$04d-%2$02d-%3$02d").when(
            is_dotted, "%3$02d.%2$02d.%1$04d"
        )
        return printf(
            template.otherwise("%2$02d/%3$02d/%1$04d"),
            F.year(date),
            F.month(date),
            F.day(date),
        )

    def permute_date(days: Column) -> Column:
        ranks = cipher.permute(
            array(floor(days / low_radix), days % low_radix),
            lit([*DAY_RADICES]),
            lit("day"),
        )
        date = bind(ranks, lambda new: date_add(epoch, new[0] * low_radix + new[1]))
        return when(days.isNotNull(), bind(date, format_date))

    return bind(
        date_diff(concat_ws("-", year, month, day).try_cast("date"), epoch),
        permute_date,
    )


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Permute the local part of an address, preserving the domain. Letters outside Latin-1 are unchanged."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    alphabets = (string.digits, string.ascii_lowercase, ACCENTED_LETTERS)
    return concat_ws(
        "@", _permute_letters(local_part, alphabets, cipher, lower(domain)), domain
    )


def _pseudonymize_hex_secret(value: Column, cipher: Feistel) -> Column:
    return _permute_letters(value, (string.digits, "abcdef"), cipher, lit("secret"))


# A number must not be part of a longer one, such as a version string. A secret must follow a keyword like "token".
_STARTS_NUMBER = r"(?=[\d+(])(?<!\d[.\-/])"
_ENDS_NUMBER = r"(?![.\-/]\d)"
_SECRET_CONTEXT_PATTERN = (
    r"(?=\p{XDigit}{32})(?<=(?i:token|secret|key|password)[\"']? {0,2}[=:] {0,2}[\"']?)"
)


def _numeric_pii_type(
    name: str, pattern: str, replace: Callable[[Column, Feistel], Column]
) -> PiiFormat:
    return PiiFormat(name, pattern, replace, _STARTS_NUMBER, _ENDS_NUMBER)


# Earlier types take precedence at the same position. All quantifiers are bounded, so matching takes linear time.
PII_TYPES = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+\-]{0,63}+@(?:[\p{L}\d\-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "secret",
        r"\p{XDigit}{32,128}",
        _pseudonymize_hex_secret,
        _SECRET_CONTEXT_PATTERN,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2}(?: \d{4}){0,5}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _numeric_pii_type(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ \-]\d{4}){3}|[ \-]\d{6}[ \-]\d{5})",
        _pseudonymize_card,
    ),
    _numeric_pii_type(
        "ip_address",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        _pseudonymize_ip_address,
    ),
    _numeric_pii_type(
        "date",
        r"(?:19|20)\d\d-\d\d-\d\d|(?:\d\d\.\d\d\.|\d\d/\d\d/)(?:19|20)\d\d",
        _pseudonymize_date,
    ),
    _numeric_pii_type("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _numeric_pii_type(
        "phone",
        r"(?:\+?1[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[.\-])\d{3}[.\-]\d{4}|\+[1-9](?:[ ().\-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
)
PII_PATTERN = (
    r"(?<![\p{L}\d])(?:"
    + "|".join(
        f"{pii_type.before}(?:{pii_type.pattern}){pii_type.after}"
        for pii_type in PII_TYPES
    )
    + r")(?![\p{L}\d])"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``replaced`` column listing each replaced value's type, in text order.

    Text length is preserved, and matches that fail validation are unchanged. Null text stays null with an empty
    list, duplicate rows are kept, and other columns pass through, except that ``replaced`` is overwritten.
    Query plans contain a hash of the key that is as sensitive as the key, so protect Spark's event logs accordingly.
    """
    return _apply_cipher(docs, Feistel(key))


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Reverse :func:`pseudonymize`."""
    return _apply_cipher(docs, Feistel(key, inverse=True))


def _apply_cipher(docs: DataFrame, cipher: Feistel) -> DataFrame:
    text = col("text")

    def build_replacement(value: Column) -> Column:
        cases = (
            when(
                value.rlike(f"^(?:{pii_type.pattern})$"),
                struct(
                    lit(pii_type.name).alias("kind"),
                    pii_type.replace(value, cipher).alias("new"),
                    value.alias("old"),
                ),
            )
            for pii_type in PII_TYPES
        )
        return coalesce(*cases)

    def apply_replacements(replacements: Column, separators: Column) -> Column:
        parts = transform(
            replacements, lambda value: coalesce(value["new"], value["old"])
        )
        replaced_types = F.filter(replacements, lambda value: value["new"].isNotNull())[
            "kind"
        ]
        return struct(
            _interleave(separators, parts).alias("text"),
            replaced_types.alias("replaced"),
        )

    def rewrite_text(replacements: Column) -> Column:
        unchanged = struct(text, array().cast("array<string>").alias("replaced"))
        return when(
            size(replacements) > 0,
            apply_replacements(replacements, split(text, PII_PATTERN)),
        ).otherwise(unchanged)

    matches = when(text.rlike(r"[\d@]"), regexp_extract_all(text, lit(PII_PATTERN), 0))
    # explode() evaluates the struct once, whereas a projection would re-evaluate it for each field.
    result = explode(
        array(bind(transform(matches, build_replacement), rewrite_text))
    ).alias("result")
    result_columns = {name: col("result")[name] for name in ("text", "replaced")}
    columns = {name: col("row")[name] for name in docs.columns} | result_columns
    return docs.select(struct("*").alias("row"), result).select(
        *(c.alias(name) for name, c in columns.items())
    )
