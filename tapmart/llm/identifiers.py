"""Detection, validation and format-preserving pseudonymisation of personal identifiers (PII)."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from tapmart.llm.feistel import KeyedCycle

_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_LAST_DAY = dt.date(2099, 12, 31).toordinal()
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a social security number.
_SSN_PARTS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(
    value: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace each match of ``pattern`` (digits by default) with the next replacement, preserving punctuation."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), value)


def _encipher_characters(
    value: str, alphabets: Sequence[str], cycle: KeyedCycle, tweak: str
) -> str:
    """Encrypt ``value``, keeping each character within its alphabet. Characters in no alphabet are unchanged."""
    choices = [
        next((alphabet for alphabet in alphabets if character in alphabet), character)
        for character in value
    ]
    return "".join(cycle.move_choices(value, choices, tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymise_card(value: str, cycle: KeyedCycle) -> str | None:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _encipher_characters(
        number[1:-1], [digits], cycle, f"card {number[0]}"
    )
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymise_iban(value: str, cycle: KeyedCycle) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if _iban_check_digits(country, account) != compact[2:4]:
        return None
    account = _encipher_characters(
        account, [digits, ascii_uppercase], cycle, f"iban {country}"
    )
    return _replace_digits(
        value, country + _iban_check_digits(country, account) + account, "[^ ]"
    )


def _pseudonymise_ssn(value: str, cycle: KeyedCycle) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cycle.move_choices(parts, _SSN_PARTS, "ssn"))


def _pseudonymise_ip_address(value: str, cycle: KeyedCycle) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets, choices = zip(
        *((int(octet), _OCTETS_BY_LENGTH[len(octet)]) for octet in value.split("."))
    )
    if not all(octet in allowed for octet, allowed in zip(octets, choices)):
        return None
    return ".".join(map(str, cycle.move_choices(octets, choices, "ip")))


def _pseudonymise_phone(value: str, cycle: KeyedCycle) -> str:
    """Pseudonymise a phone number, preserving its world zone (the first digit of the country code).

    North American numbers stay dialable, and map to the same number with or without the +1 prefix.
    """
    number = _extract_digits(value)
    if value[0] == "+" and (number[0] != "1" or len(number) != 11):
        return _replace_digits(
            value,
            number[0]
            + _encipher_characters(number[1:], [digits], cycle, f"phone {number[0]}"),
        )
    national, choices = number[-10:], [digits] * 10
    for position in (0, 3):
        choices[position] = (
            digits[:2] if national[position] in digits[:2] else digits[2:]
        )
    return _replace_digits(
        value, [*number[:-10], *cycle.move_choices(national, choices, "phone")]
    )


def _pseudonymise_date(value: str, cycle: KeyedCycle) -> str | None:
    """Pseudonymise a year-first or year-last date, preserving its format.

    Year-last dates are parsed as day-first with dots and month-first with slashes. A day-first date with slashes is
    only detectable when the day exceeds 12, so these dates always map to another date whose day exceeds 12.
    """
    parts = re.split("[-./]", value)
    is_day_first = "." in value or int(parts[0]) > 12
    date_format = (
        "%Y%m%d" if len(parts[0]) == 4 else "%d%m%Y" if is_day_first else "%m%d%Y"
    )
    fields = dict(zip(date_format[1::2], map(int, parts)))
    try:
        date = dt.date(fields["Y"], fields["m"], fields["d"])
    except ValueError:
        return None
    while True:
        day_offset = cycle.move(
            date.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, "date"
        )
        date = dt.date.fromordinal(_FIRST_DAY + day_offset)
        if date.day > 12 or date_format != "%d%m%Y" or "." in value:
            return _replace_digits(value, date.strftime(date_format))


def _pseudonymise_email(value: str, cycle: KeyedCycle) -> str:
    """Pseudonymise an email address, preserving punctuation, letter case and the top-level domain."""
    address, dot, tld = value.rpartition(".")
    encrypted = _encipher_characters(
        address.encode().lower().decode(), [digits, ascii_lowercase], cycle, "email"
    )
    return (
        "".join(
            new.upper() if old in ascii_uppercase else new
            for old, new in zip(address, encrypted)
        )
        + dot
        + tld
    )


def _pseudonymise_credential(value: str, cycle: KeyedCycle) -> str:
    return _encipher_characters(
        value, [digits, ascii_lowercase, ascii_uppercase], cycle, "credential"
    )


def _pseudonymise_access_key(value: str, cycle: KeyedCycle) -> str:
    return value[:4] + _pseudonymise_credential(value[4:], cycle)


def _standalone_number_pattern(pattern: str) -> str:
    """Wrap ``pattern`` so it does not match inside a word, a longer number or a version string."""
    return rf"(?=[0-9(+])(?<![0-9A-Za-z_])(?<![0-9][-./])({pattern})(?![0-9A-Za-z_]|[-.][0-9])"


_YEAR = "(?:19|20)[0-9]{2}"

# Each pattern has one capture group. If several match at the same offset, the first valid match takes precedence.
_FORMATS: dict[str, tuple[str, Callable[[str, KeyedCycle], str | None]]] = {
    "email": (
        r"(?<![\w.%+-])([\w.%+-]{1,128}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})",
        _pseudonymise_email,
    ),
    "credential": (
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?(?=[\w+/-]{0,255}[0-9])([\w+/-]{8,256})""",
        _pseudonymise_credential,
    ),
    "access_key": (r"\b(A[KS]IA[0-9A-Z]{16})\b", _pseudonymise_access_key),
    "iban": (
        r"\b([A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?))\b",
        _pseudonymise_iban,
    ),
    "card": (
        _standalone_number_pattern(
            r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
        ),
        _pseudonymise_card,
    ),
    "ip_address": (
        _standalone_number_pattern(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        _pseudonymise_ip_address,
    ),
    "ssn": (
        _standalone_number_pattern(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _pseudonymise_ssn,
    ),
    "date": (
        _standalone_number_pattern(
            rf"{_YEAR}(?:-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}|(?:[0-9]{{2}}[./]){{2}}{_YEAR}"
        ),
        _pseudonymise_date,
    ),
    "phone": (
        _standalone_number_pattern(
            r"(?:\+1[ .-]?|1[.-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
            r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[0-9]"
        ),
        _pseudonymise_phone,
    ),
}
KINDS = tuple(_FORMATS)

_PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _) in _FORMATS.items()}
_IDENTIFIER_MARKERS = [*f"{digits}@".encode(), b"AKIA", b"ASIA"]


def may_contain_identifier(text: bytes) -> bool:
    """Check whether ``text`` may contain PII. This cheap prefilter rejects most prose and has no false negatives."""
    return any(map(text.__contains__, _IDENTIFIER_MARKERS))


def find_replacements(
    line: str, kinds: Iterable[str], cycle: KeyedCycle
) -> Iterator[tuple[str, int, str]]:
    """Yield the kind, offset and same-length replacement of each valid identifier, in order and without overlaps."""
    matches = [
        (kind, match) for kind in kinds for match in _PATTERNS[kind].finditer(line)
    ]
    last_end = 0
    for kind, match in sorted(
        matches,
        key=lambda candidate: (candidate[1].start(1), KINDS.index(candidate[0])),
    ):
        if match.start(1) >= last_end and (
            replacement := _FORMATS[kind][1](match[1], cycle)
        ):
            last_end = match.end(1)
            yield kind, match.start(1), replacement
