"""PII format definitions: the regex, validator and format-preserving pseudonymizer for each type."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    from_json,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    translate,
    upper,
    when,
    zip_with,
)

from storescan.functions.arrays import bind
from storescan.llm.feistel import FeistelCipher, interleave

FIRST_YEAR, YEARS = 1900, 200
NOT_AFTER_WORD = "(?<![A-Za-z0-9])"
NOT_BEFORE_WORD = "(?![A-Za-z0-9])"

_ALPHANUMERIC_ALPHABETS = (digits, ascii_lowercase, ascii_uppercase)
_HEX_ALPHABETS = ("0123456789abcdef",)

# Countries whose IBANs end in a full four-character group, keyed by group count after the first.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
}
# Calling codes of closed numbering plans, keyed by the maximum number of digits after the code.
_CALLING_CODES_BY_NUMBER_LENGTH = {
    8: "45|47|65",
    9: "27|31|32|33|34|36|40|41|46|48|61|351|353|420",
    10: "1|7|20|30|39|44|52|81|82|90|91",
    11: "55|86",
}

_EMAIL_PATTERN = (
    r"[\w\p{IsLatin}.+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
)
_SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)
_CARD_PATTERN = (
    r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|(?:\d{4}[ -]){3}\d{4}(?:[ -]\d{3})?"
)
_IBAN_PATTERN = "|".join(
    [
        *(
            rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{n}}}"
            for n, countries in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
        ),
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})",
    ]
)
_NEXT_DIGIT_PATTERN = r"(?:[ .()-]{0,2}\d)"
_PHONE_PATTERN = "|".join(
    [
        r"(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        *(
            rf"\+(?:{c})(?: ?\(0\))?+{_NEXT_DIGIT_PATTERN}{{8,{n}}}"
            for n, c in _CALLING_CODES_BY_NUMBER_LENGTH.items()
        ),
        rf"\+[2-9]{_NEXT_DIGIT_PATTERN}{{7,14}}(?![./]\d)",
    ]
)
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"
_IPV6_PATTERN = (
    rf"(?:[23]\p{{XDigit}}|[Ff][C-Fc-f])\p{{XDigit}}{{2}}"
    rf"(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{0,6}}::(?:{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,5}})?)"
)

# Date patterns in priority order, mapped to the positions of the year, month and day fields.
_DATE_LAYOUTS = {
    r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?": (0, 1, 2),
    r"\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}": (2, 0, 1),
    r"\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}": (2, 1, 0),
}


class PiiFormat(NamedTuple):
    """A PII type whose values match `pattern`, are followed by `ending` and pass `is_valid`.

    A match on a grouped value can extend into an adjacent number. For such formats, `ends` takes
    the valid values among the match and its prefixes, shortest first, and selects the plausible ones.
    """

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    ends: Callable[[Column], Column] | None = None
    ending: str = NOT_BEFORE_WORD


def _transform_after_prefix(
    prefix: str, value: Column, transform: Callable[[Column], Column]
) -> Column:
    """Preserve the leading match of the `prefix` regex and apply `transform` to the rest."""
    head, rest = (regexp_extract(value, f"^({prefix})(.*)", group) for group in (1, 2))
    return concat(head, bind(rest, transform))


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt all but the top-level domain. The mapping is case-insensitive but preserves case."""
    name, tld = (regexp_extract(value, r"(.*)(\..*)", group) for group in (1, 2))
    lowercased = translate(name, ascii_uppercase, ascii_lowercase)
    encrypted = bind(
        lowercased, lambda text: cipher.respell(text, (digits, ascii_lowercase))
    )
    recased_chars = zip_with(
        split(name, ""),
        split(encrypted, ""),
        lambda old, new: when(old.between("A", "Z"), upper(new)).otherwise(new),
    )
    return concat(concat_ws("", recased_chars), tld)


def _is_secret(value: Column) -> Column:
    """Require lowercase hex or at least one digit, since a plain word after 'token:' is prose."""
    return value.rlike(f"^{_SECRET_NAME_PATTERN}(?:[a-f]++$|[^0-9]*+[0-9])")


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    def encrypt(secret: Column) -> Column:
        as_hex = when(
            secret.rlike("^[0-9a-f]++$"), cipher.respell(secret, _HEX_ALPHABETS)
        )
        return as_hex.otherwise(cipher.respell(secret, _ALPHANUMERIC_ALPHABETS))

    return _transform_after_prefix(_SECRET_NAME_PATTERN, value, encrypt)


def _pseudonymize_access_key(value: Column, cipher: FeistelCipher) -> Column:
    return _transform_after_prefix(
        ".{4}", value, lambda rest: cipher.respell(rest, _ALPHANUMERIC_ALPHABETS)
    )


def _build_iban(iban: Column, account: Column) -> Column:
    """Build an IBAN for `account` with the country code of `iban` and mod-97 check digits."""

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    country = substring(iban, 1, 2)
    rearranged = concat(replace(account, lit(" ")), country, lit("00"))
    remainder = aggregate(split(rearranged, ""), lit(0), update_remainder)
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _is_valid_iban(value: Column) -> Column:
    is_long_enough = length(replace(value, lit(" "))) >= 15
    return is_long_enough & (_build_iban(value, substr(value, lit(5))) == value)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt the account number, preserving the country code and recomputing the check digits."""
    encrypted = cipher.respell(substr(value, lit(5)), _ALPHANUMERIC_ALPHABETS)
    return bind(encrypted, lambda account: _build_iban(value, account))


def _append_luhn_digit(payload: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = reverse(regexp_extract_all(payload, lit(r"\d"), lit(0)))
    terms = F.transform(reversed_digits.cast("array<int>"), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(payload, pmod(-total, 10).cast("string"))


def _is_valid_card(value: Column) -> Column:
    return _append_luhn_digit(left(value, length(value) - 1)) == value


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt all but the first digit (the card network) and recompute the Luhn check digit."""
    payload = left(value, length(value) - 1)
    encrypted = _transform_after_prefix(
        ".", payload, lambda rest: cipher.respell(rest, (digits,))
    )
    return bind(encrypted, _append_luhn_digit)


def _extract_numbers(value: Column) -> Column:
    return split(value, r"\D").cast("array<int>")


def _replace_numbers(value: Column, numbers: Column) -> Column:
    """Replace the numeric fields of `value` with `numbers`, preserving separators and widths."""
    fields = split(value, r"\D")
    padded = zip_with(
        numbers, fields, lambda new, old: lpad(new.cast("string"), length(old), "0")
    )
    return interleave(padded, regexp_extract_all(value, lit(r"\D"), lit(0)))


def _is_valid_ssn(value: Column) -> Column:
    """Check that the area is 1-899 (excluding 666), the group 1-99 and the serial 1-9999."""
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    encoded = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def decode(permuted: Column) -> Column:
        return array(
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    return _replace_numbers(
        value, bind(cipher.permute(encoded, lit([898, 99, 9999])), decode)
    )


def _is_valid_date(year: Column, month: Column, day: Column) -> Column:
    is_calendar_date = concat_ws("-", year, month, day).try_cast("date").isNotNull()
    return year.between(FIRST_YEAR, FIRST_YEAR + YEARS - 1) & is_calendar_date


def _detect_date_layout(value: Column) -> Column:
    """Return the year, month and day positions of the first layout giving a valid date, or null."""

    def try_layout(numbers: Column, layout: str, positions: Sequence[int]) -> Column:
        is_match = value.rlike(f"^(?:{layout})$") & _is_valid_date(
            *(numbers[i] for i in positions)
        )
        return when(is_match, lit(list(positions)))

    layouts = _DATE_LAYOUTS.items()
    return bind(
        _extract_numbers(value),
        lambda nums: coalesce(*(try_layout(nums, *item) for item in layouts)),
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date consistently across layouts, preserving the month and day digit counts."""
    leap_year_dates = [date(2000, 1, 1) + timedelta(n) for n in range(366)]
    widths = [(False, False), (False, True), (True, False), (True, True)]
    month_days = [
        [[d.month, d.day] for d in leap_year_dates if (d.month > 9, d.day > 9) == w]
        for w in widths
    ]
    month_days_by_width = from_json(lit(str(month_days)), "array<array<array<int>>>")

    def permute_date(year: Column, month: Column, day: Column) -> Column:
        def permute_within(candidates: Column) -> Column:
            def decode(encoded: Column) -> list[Column]:
                return [
                    encoded[0] + FIRST_YEAR,
                    candidates[encoded[1]][0],
                    candidates[encoded[1]][1],
                ]

            # Cycle walking: permute 29 February of a non-leap year again, so dates never collide.
            def cycle_walk(encoded: Column, step: Column) -> Column:
                permuted = cipher.permute(encoded, array(lit(YEARS), size(candidates)))
                is_leap_day = candidates[encoded[1]] == lit([2, 29])
                should_permute = (step == 0) | (
                    is_leap_day & ~_is_valid_date(*decode(encoded))
                )
                return when(should_permute, permuted).otherwise(encoded)

            encoded = array(
                year - FIRST_YEAR, array_position(candidates, array(month, day)) - 1
            )
            steps = sequence(lit(0), lit(YEARS))
            initial = encoded.cast("array<int>")
            return aggregate(steps, initial, cycle_walk, lambda acc: array(decode(acc)))

        return bind(
            month_days_by_width[2 * (month > 9).cast("int") + (day > 9).cast("int")],
            permute_within,
        )

    def rewrite_date(positions: Column) -> Column:
        new_date = permute_date(
            *(_extract_numbers(value)[positions[i]] for i in range(3))
        )
        indexed_fields = zip_with(
            positions, new_date, lambda pos, n: struct(pos.alias("at"), n.alias("n"))
        )
        return _replace_numbers(value, sort_array(indexed_fields)["n"])

    return bind(_detect_date_layout(value), rewrite_date)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the octets, preserving each one's digit count and keeping it below 256."""
    octets = _extract_numbers(value)

    def select_by_width(*choices: int) -> Column:
        return F.transform(
            octets, lambda n: lit(list(choices))[length(n.cast("string")) - 1]
        )

    lower_bounds = select_by_width(0, 10, 100)
    permuted = cipher.permute(
        zip_with(octets, lower_bounds, lambda a, b: a - b), select_by_width(10, 90, 156)
    )
    return _replace_numbers(value, zip_with(permuted, lower_bounds, lambda a, b: a + b))


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt the address, preserving the colons and the first two digits (the address type)."""
    encrypted = _transform_after_prefix(
        "..", lower(value), lambda rest: cipher.respell(rest, _HEX_ALPHABETS)
    )
    return when(value.rlike("[A-F]"), upper(encrypted)).otherwise(encrypted)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt the digits after the calling code, or after the first two for open numbering plans."""
    known_codes = "|".join(_CALLING_CODES_BY_NUMBER_LENGTH.values())
    calling_code = rf"\+(?:{known_codes}|\d\d)(?: ?\(0\))?|1(?=(?:\D*\d){{10}})|"
    return _transform_after_prefix(
        calling_code, value, lambda rest: cipher.respell(rest, (digits,))
    )


PII_FORMATS = {
    "email": PiiFormat(_EMAIL_PATTERN, _pseudonymize_email),
    "secret": PiiFormat(
        _SECRET_NAME_PATTERN + r"[\w+/-]{8,}+(?!@|\.[\w.+-]{0,64}@)",
        _pseudonymize_secret,
        _is_secret,
    ),
    "access_key": PiiFormat("A[KS]IA[A-Z0-9]{16}", _pseudonymize_access_key),
    "iban": PiiFormat(
        _IBAN_PATTERN,
        _pseudonymize_iban,
        _is_valid_iban,
        ends=lambda valid: F.slice(valid, -1, 1),
    ),
    # Prefer the shortest match: three digits after a valid card number are more likely its CVV.
    "card": PiiFormat(
        rf"(?<!\d\.)(?:{_CARD_PATTERN})",
        _pseudonymize_card,
        _is_valid_card,
        lambda valid: F.slice(valid, 1, 1),
    ),
    "social_security": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn, _is_valid_ssn),
    "date": PiiFormat(
        "|".join(_DATE_LAYOUTS),
        _pseudonymize_date,
        lambda value: _detect_date_layout(value).isNotNull(),
        ending=rf"(?:{NOT_BEFORE_WORD}|(?=T\d\d))",
    ),
    "ip_address": PiiFormat(
        r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)",
        _pseudonymize_ipv4,
        lambda value: array_max(_extract_numbers(value)) <= 255,
    ),
    "ipv6_address": PiiFormat(_IPV6_PATTERN, _pseudonymize_ipv6),
    "phone": PiiFormat(_PHONE_PATTERN, _pseudonymize_phone, ends=lambda valid: valid),
}
