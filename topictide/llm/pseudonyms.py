"""Format-preserving pseudonymization of personal identifiers, dates and email addresses, using only SQL functions.

A value that passes validation is encoded as mixed-radix digits, such that every digit combination is a valid value.
A Feistel network permutes the digits under a secret key, and the result is rendered in the original layout. Equal
values therefore get equal pseudonyms across documents and layouts, distinct values never collide, and the mapping
is reversible with the key. No lookup table or shuffle is needed.

Some layouts can represent only a subset of dates, such as 3/7/2021, 25/12/2020 and March 7, 2021. Such a date is
permuted within that subset, so its pseudonym is consistent and unique only among dates with the same layout.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.arrays import bind
from topictide.llm.rows import with_struct_fields

# Takes digits, their radices and a format-specific tweak, and returns the permuted digits.
PermuteFn = Callable[[Column, Column, Column], Column]
RuleFn = Callable[[Column], Column]

FEISTEL_ROUNDS = 10

# A match cannot start or end inside a word or a longer dotted or hyphenated number, but a time of day may follow.
LEFT_BOUNDARY = r"(?<![A-Za-z0-9_])(?<![0-9][.-])"
RIGHT_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z0-9_]|[.-][0-9])"

# Supported dates span the years 1900 to 2099, a total of 17 * 4,297 days.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
YEAR_PATTERN = r"(?:19|20)\d\d"

# English month names, in full or abbreviated to three letters.
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
MONTH_PATTERN = f"(?=[A-Z])(?:{'|'.join(MONTHS + SHORT_MONTHS)})"
DATE_FIELD_PATTERN = "[0-9]+|[A-Za-z]+"


def feistel(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply a keyed permutation over all digit arrays with the given radices.

    Even and odd positions form the two halves of the Feistel network. Each round adds a keyed hash of one to the other.
    """
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, index: index % 2 != round_index % 2
        ).cast("array<string>")

        def shift_digit(digit: Column, index: Column) -> Column:
            message = F.concat_ws(
                "|", secret, tweak, F.size(state), round_index, index, fixed_half
            )
            shift = F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast(
                "bigint"
            )
            return F.when(
                index % 2 == round_index % 2,
                F.pmod(digit + sign * shift, radices[index]),
            ).otherwise(digit)

        return F.transform(state, shift_digit)

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::sign]),
        digits.cast("array<bigint>"),
        apply_round,
    )


def _cycle_walk(
    start: Column, step: RuleFn, render: RuleFn, domain_size: int
) -> Column:
    """Permute the digits repeatedly until ``render`` returns a non-null string (Black and Rogaway, 2002).

    This permutes the values that can be rendered. The walk returns to its start within ``domain_size`` steps.
    Two nested loops allow that many steps while leaving few no-op iterations when the first step succeeds.
    """
    iterations = F.sequence(F.lit(0), F.lit(math.isqrt(domain_size)))
    state_type = "struct<digits: array<bigint>, spelling: string>"

    def advance(state: Column) -> Column:
        return bind(
            step(state.digits),
            lambda permuted: F.struct(permuted, render(permuted)).cast(state_type),
        )

    def repeat_until_rendered(initial: Column, body: RuleFn) -> Column:
        return F.aggregate(
            iterations,
            initial,
            lambda state, _: F.when(state.spelling.isNull(), body(state)).otherwise(
                state
            ),
        )

    return repeat_until_rendered(
        F.struct(start, F.lit(None)).cast(state_type),
        partial(repeat_until_rendered, body=advance),
    ).spelling


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, "[0-9]").cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern, -1),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")


def _permute_decimal_digits(
    digits: Column, permute: PermuteFn, tweak: Column
) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)), tweak)


def _permute_card_number(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the first (network) digit and recomputing the check digit.

    Major networks start with 2 to 6. Other numbers must have exactly 16 digits, which excludes most IDs and timestamps.
    """

    def compute_check_digit(payload: Column) -> Column:
        terms = F.transform(
            F.reverse(payload), lambda digit, index: digit * (2 - index % 2)
        )
        total = F.aggregate(
            terms,
            F.lit(0).cast("bigint"),
            lambda acc, term: acc + term + (term > 9).cast("int"),
        )
        return F.pmod(-total, F.lit(10))

    def build_pseudonym(digits: Column) -> Column:
        middle = _permute_decimal_digits(
            F.slice(digits, 2, F.size(digits) - 2),
            permute,
            F.concat_ws(" ", F.lit("card"), digits[0]),
        )
        new_digits = bind(
            F.array_prepend(middle, digits[0]),
            lambda payload: F.array_append(payload, compute_check_digit(payload)),
        )
        is_valid = compute_check_digit(
            F.slice(digits, 1, F.size(digits) - 1)
        ) == F.element_at(digits, -1)
        return F.when(is_valid, _replace_matches(value, "[0-9]", new_digits))

    return bind(_extract_digits(value), build_pseudonym)


def _permute_iban(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize the account digits of a mod-97-valid IBAN, preserving letters and recomputing the check digits."""

    def compute_check_digits(account: Column) -> Column:
        chars = _extract_matches(F.concat(account, country, F.lit("00")), "[A-Z0-9]")
        digits = _extract_digits(
            F.array_join(F.transform(chars, lambda char: F.conv(char, 36, 10)), "")
        )
        remainder = F.aggregate(
            digits, F.lit(0).cast("bigint"), lambda acc, digit: (10 * acc + digit) % 97
        )
        return F.format_string("%02d", 98 - remainder)

    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    permuted = _replace_matches(
        account,
        "[0-9]",
        _permute_decimal_digits(
            _extract_digits(account), permute, F.concat(F.lit("iban "), country)
        ),
    )
    pseudonym = bind(
        permuted,
        lambda new_account: F.concat(
            country, compute_check_digits(new_account), new_account
        ),
    )
    return F.when(compute_check_digits(account) == F.substring(value, 3, 2), pseudonym)


def _permute_north_american_phone(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize a ten-digit North American phone number, preserving any leading country code.

    Without a +1 prefix, the area code and exchange must start with 2 to 9. Each starts with 0 or 1 in the pseudonym
    if and only if it does in the original.
    """

    def build_pseudonym(digits: Column) -> Column:
        number = F.slice(digits, -10, 10)
        standard_minimums = F.lit([2, 0, 0, 2, 0, 0, 0, 0, 0, 0])
        minimums = F.zip_with(
            number,
            standard_minimums,
            lambda digit, low: F.when(digit < low, 0).otherwise(low),
        )
        radices = F.zip_with(
            number,
            standard_minimums,
            lambda digit, low: F.when(digit < low, low).otherwise(10 - low),
        )
        offsets = F.zip_with(number, minimums, lambda digit, low: digit - low)
        permuted = bind(
            radices,
            lambda bound_radices: permute(offsets, bound_radices, F.lit("phone 1")),
        )
        national_number = F.zip_with(permuted, minimums, lambda digit, low: digit + low)
        return _replace_matches(
            value,
            "[0-9]",
            F.concat(F.slice(digits, 1, F.size(digits) - 10), national_number),
        )

    return bind(_extract_digits(value), build_pseudonym)


def _permute_international_phone(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize the 8 to 15 digits after a plus sign, preserving the first two (the country or region prefix)."""
    region = F.slice(_extract_digits(value), 1, 2)
    remaining_digits = F.slice(_extract_digits(value), 3, 13)
    tweak = F.concat_ws(" ", F.lit("phone"), region.cast("array<string>"))
    return _replace_matches(
        value,
        "[0-9]",
        F.concat(region, _permute_decimal_digits(remaining_digits, permute, tweak)),
    )


def _permute_ssn(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize a valid SSN: area 001 to 899 except 666, with a nonzero group and serial number."""
    area, group, serial = (
        F.split(value, "-")[index].cast("bigint") for index in range(3)
    )
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        bind(permute(digits, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _permute_ip_address(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize a valid IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.").cast("array<bigint>")
    minimums = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = permute(
        F.zip_with(octets, minimums, lambda octet, low: octet - low),
        radices,
        radices.cast("string"),
    )
    pseudonym = F.array_join(
        F.zip_with(permuted, minimums, lambda digit, low: (digit + low).cast("string")),
        ".",
    )
    return F.when(F.array_max(octets) <= 255, pseudonym)


def _infer_date_order(value: Column) -> Column:
    """Infer the order of year, month and day. Slash-separated dates are month-first unless the first number exceeds 12."""
    is_month_first = value.rlike(r"^(?:[A-Z]|(?:0?\d|1[0-2])/)")
    return F.split(
        F.when(value.rlike(r"^\d{4}"), "y m d")
        .when(is_month_first, "m d y")
        .otherwise("d m y"),
        " ",
    )


def _permute_date(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize a valid calendar date, preserving field order and widths, including the length of a month name."""

    def build_pseudonym(fields: Column) -> Column:
        month_number = fields["m"].try_cast("int")
        month = F.coalesce(
            month_number,
            F.array_position(F.lit(SHORT_MONTHS), F.substring(fields["m"], 1, 3)),
        )
        parsed_date = F.concat_ws("-", fields["y"], month, fields["d"]).try_cast("date")
        day_offset = F.date_diff(parsed_date, F.lit(FIRST_DAY))
        digits = F.array(
            F.floor(day_offset / DAY_RADICES[1]), day_offset % DAY_RADICES[1]
        )

        def format_date(permuted: Column) -> Column:
            new_date = F.date_add(
                F.lit(FIRST_DAY),
                (permuted[0] * DAY_RADICES[1] + permuted[1]).cast("int"),
            )
            parts = F.map_values(
                F.transform_values(fields, partial(_format_date_field, new_date))
            )
            return bind(
                _replace_matches(value, DATE_FIELD_PATTERN, parts),
                lambda text: F.when(has_same_layout(text), text),
            )

        step = partial(permute, radices=F.lit(list(DAY_RADICES)), tweak=F.lit("date"))
        return F.when(
            parsed_date.isNotNull(),
            _cycle_walk(digits, step, format_date, math.prod(DAY_RADICES)),
        )

    def has_same_layout(text: Column) -> Column:
        return (F.length(text) == F.length(value)) & (
            _infer_date_order(text) == _infer_date_order(value)
        )

    return bind(
        F.map_from_arrays(
            _infer_date_order(value), _extract_matches(value, DATE_FIELD_PATTERN)
        ),
        build_pseudonym,
    )


def _format_date_field(day: Column, field: Column, example: Column) -> Column:
    """Format the y, m or d field of ``day`` to match ``example``, or return null if the width would differ."""
    number = (
        F.when(field == "y", F.year(day))
        .when(field == "m", F.month(day))
        .otherwise(F.day(day))
    )
    width = F.length(example)
    month_name = F.element_at(
        F.when(width == 3, F.lit(SHORT_MONTHS)).otherwise(F.lit(MONTHS)), number
    )
    numeral = F.when(width == 2, F.format_string("%02d", number)).otherwise(
        number.cast("string")
    )
    formatted = F.when(example.rlike("[0-9]"), numeral).otherwise(month_name)
    return bind(formatted, lambda text: F.when(F.length(text) == width, text))


def _permute_email(value: Column, permute: PermuteFn) -> Column:
    """Pseudonymize the local part, preserving letter and digit positions, case and punctuation. The domain is unchanged."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def build_pseudonym(codes: Column) -> Column:
        def get_base_code(code: Column) -> Column:
            return (
                F.when(code >= ord("a"), ord("a"))
                .when(code >= ord("A"), ord("A"))
                .otherwise(ord("0"))
            )

        digits = F.transform(codes, lambda code: code - get_base_code(code))
        radices = F.transform(
            codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
        )
        permuted = permute(digits, radices, F.concat(F.lit("email "), F.lower(domain)))
        chars = F.zip_with(
            permuted, codes, lambda digit, code: F.char(digit + get_base_code(code))
        )
        return F.concat(
            _replace_matches(local_part, "[A-Za-z0-9]", chars), F.lit("@"), domain
        )

    return bind(
        F.transform(
            _extract_matches(local_part, "[A-Za-z0-9]"), lambda char: F.ascii(char)
        ),
        build_pseudonym,
    )


# Maps each format to its regex and a rule that returns the pseudonym (null if invalid). The first matching format is used.
FORMATS: dict[str, tuple[str, Callable[[Column, PermuteFn], Column]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [A-Z0-9]{1,4})",
        _permute_iban,
    ),
    "card": (
        r"\d{4}(?:\d{12}|(?:[ -]\d{4}){3})|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})",
        _permute_card_number,
    ),
    "north_american_phone": (
        r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        r"|(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}",
        _permute_north_american_phone,
    ),
    "international_phone": (
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        _permute_international_phone,
    ),
    "social_security_number": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "ip_address": (
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        _permute_ip_address,
    ),
    "date": (
        rf"{YEAR_PATTERN}(?:-\d\d?-|/\d\d?/)\d\d?|\d\d?(?:\.\d\d?\.|/\d\d?/| {MONTH_PATTERN} ){YEAR_PATTERN}|{MONTH_PATTERN} \d\d?, {YEAR_PATTERN}",
        _permute_date,
    ),
}


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[str] = tuple(FORMATS)
) -> DataFrame:
    """Pseudonymize valid values of the given formats in ``text`` and add the replacement count as ``n_pseudonyms``.

    All other content is unchanged, including values that fail validation, and text length is preserved. Null text
    stays null. Rows are processed independently, so IDs and duplicates have no effect. A hash of the key appears in
    the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    return _rewrite(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[str] = tuple(FORMATS)
) -> DataFrame:
    """Undo :func:`pseudonymize`, given the same key and formats."""
    return _rewrite(docs, key, formats, inverse=True)


def _rewrite(
    docs: DataFrame, key: str, formats: Sequence[str], inverse: bool
) -> DataFrame:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    rules = [FORMATS[name] for name in formats]
    permute = partial(feistel, key=key, inverse=inverse)
    text = F.col("text").cast("string")
    combined_pattern = f"{LEFT_BOUNDARY}(?:{'|'.join(pattern for pattern, _ in rules)}){RIGHT_BOUNDARY}"

    def apply_rules(value: Column) -> Column:
        pseudonym = F.lit(None).cast("string")
        for pattern, rule in reversed(rules):
            pseudonym = F.when(
                value.rlike(f"^(?:{pattern})$"), rule(value, permute)
            ).otherwise(pseudonym)
        return F.struct(value.alias("value"), pseudonym.alias("pseudonym"))

    def rewrite_text(candidates: Column) -> Column:
        count = F.size(
            F.filter(candidates, lambda match: match.pseudonym.isNotNull())
        ).cast("bigint")
        new_text = _replace_matches(
            text,
            combined_pattern,
            F.transform(
                candidates, lambda match: F.coalesce(match.pseudonym, match.value)
            ),
        )
        return F.struct(
            F.when(count > 0, new_text).otherwise(text).alias("text"),
            count.alias("n_pseudonyms"),
        )

    matches = F.when(
        text.rlike("[0-9@]"), _extract_matches(text, combined_pattern)
    ).otherwise(F.array().cast("array<string>"))
    # The explode stops these nested lambdas from being inlined into a downstream UDF's argument, which Spark cannot run.
    return with_struct_fields(
        docs, F.explode(F.array(bind(F.transform(matches, apply_rules), rewrite_text)))
    )
