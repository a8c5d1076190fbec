"""PII kinds: how to find candidate spans of each kind, and the signals that the labeling functions use.

Every search runs in linear time, and no span crosses a line break.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from wordodds.llm.pii import gazetteers
from wordodds.llm.pii.gazetteers import words

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_GROUPS = r"[0-9](?:[ -]?[0-9])++"
_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_TITLE = r"(?:Dr|Mr|Mrs|Ms|Prof)\."

# Prefilter that matches every line containing a candidate span. Uses RE2 syntax so it can run on batches of lines.
CANDIDATE_LINE_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]|{_CAPITALIZED} {_CAPITALIZED}|{_TITLE} |[Pp]assword"
)


@dataclass(frozen=True)
class PiiKind:
    """A PII category. ``find`` yields candidates with high recall; the other fields are signals for labeling them."""

    name: str
    find: SpanFinder
    usual_layout: str | None = None
    is_valid: Callable[[str], bool] | None = None
    beginnings: tuple[str, ...] = ()
    last_words: frozenset[str] = frozenset()
    cues_before: frozenset[str] = frozenset()
    cues_after: frozenset[str] = frozenset()


def _make_regex_finder(
    pattern: str, predicate: Callable[[str], bool] = bool
) -> SpanFinder:
    """Build a finder for the leftmost matches that satisfy ``predicate``, using the capture group's span if any."""
    compiled = re.compile(pattern)
    return lambda line: (
        match.span(match.lastindex or 0)
        for match in compiled.finditer(line)
        if predicate(match[0])
    )


def _find_emails(line: str) -> Iterator[tuple[int, int]]:
    """Find email spans by scanning left from each domain. Trying every start would be quadratic on long words."""
    scan_offset = 0
    for domain in _EMAIL_DOMAIN.finditer(line):
        start = scan_offset + len(
            line[scan_offset : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        scan_offset = domain.start()
        if start < domain.start():
            yield start, domain.end()
            scan_offset = domain.end()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _has_valid_octets(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_card_length(value: str) -> bool:
    return 13 <= len(_extract_digits(value)) <= 19


def _has_phone_length(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _passes_luhn(value: str) -> bool:
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(reversed(_extract_digits(value)))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10 == 0


def _passes_iban_check(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


_EMAIL_CUES = words("contact email mail mailto write")
_HOST_CUES = words("address client host ip ipv6 server")
_CARD_CUES = words("account amex card carte credit debit karte mastercard tarjeta visa")
_PHONE_CUES = words(
    "call cell fax mobile phone tel telefon teléfono téléphone telephone"
)

# Spans of these kinds are always reported. They also help estimate each labeling function's reliability.
BASE_KINDS = (
    PiiKind(
        "email",
        _find_emails,
        r".+\.[A-Za-z]{2,}",
        last_words=gazetteers.EMAIL_TLDS,
        cues_before=_EMAIL_CUES,
    ),
    PiiKind(
        "ip",
        _make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
        r"[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}",
        _has_valid_octets,
        cues_before=_HOST_CUES,
    ),
    PiiKind(
        "card",
        _make_regex_finder(
            _DIGIT_GROUPS, lambda value: _has_card_length(value) and _passes_luhn(value)
        ),
        r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}",
        _passes_luhn,
        gazetteers.CARD_ISSUER_PREFIXES,
        cues_before=_CARD_CUES,
    ),
    PiiKind(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length),
        r"\+[0-9]{1,3}[ .-].+",
        _has_phone_length,
        cues_before=_PHONE_CUES,
    ),
)

# Spans of these kinds are reported if the classifier accepts them.
CLASSIFIER_KINDS = (
    PiiKind(
        "iban",
        _make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
        ),
        is_valid=_passes_iban_check,
        beginnings=gazetteers.IBAN_COUNTRY_CODES,
        cues_before=words("account bank compte cuenta iban konto"),
    ),
    # A long number that fails the Luhn check is not a card, regardless of format. Context is its only positive signal.
    PiiKind(
        "account_number",
        _make_regex_finder(
            _DIGIT_GROUPS,
            lambda value: _has_card_length(value) and not _passes_luhn(value),
        ),
        cues_before=_CARD_CUES,
    ),
    PiiKind(
        "national_id",
        _make_regex_finder(r"(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
        cues_before=words("id security social ssn taxpayer"),
    ),
    PiiKind(
        "local_phone",
        _make_regex_finder(
            r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])"
        ),
        r"(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
        cues_before=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        _make_regex_finder(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
        ),
        r".+\W[A-Za-z]{2,}",
        last_words=gazetteers.EMAIL_TLDS,
        cues_before=_EMAIL_CUES,
    ),
    PiiKind(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
            lambda value: bool(_extract_digits(value)),
        ),
        is_valid=_is_ipv6,
        cues_before=_HOST_CUES,
    ),
    PiiKind(
        "secret",
        _make_regex_finder(
            r"""(?a)[Pp]assword"? ?[:=] ?["']?([^\s"']{6,})|(?<![\w-])(?=[\w-]*?[0-9])(?=[\w-]*?[A-Za-z])[\w-]{20,}"""
        ),
        beginnings=gazetteers.API_KEY_PREFIXES,
        cues_before=words(
            "apikey authorization bearer key passwd password secret token"
        ),
    ),
    PiiKind(
        "birth_date",
        _make_regex_finder(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
        cues_before=words("birth birthday born dob geboren nacimiento naissance"),
    ),
    PiiKind(
        "address",
        _make_regex_finder(rf"(?<![\w.])[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b"),
        last_words=gazetteers.STREET_WORDS,
        cues_before=words("address adresse dirección lives living resides"),
        cues_after=words("apartment apt flat suite"),
    ),
    PiiKind(
        "name",
        _make_regex_finder(
            rf"\b(?:{_TITLE}|(?!(?:Call|Contact|Dear|Hello|Hi|The) ){_CAPITALIZED})(?: {_CAPITALIZED}\b){{1,3}}"
        ),
        rf"{_TITLE} .+",
        beginnings=tuple(f"{name} " for name in sorted(gazetteers.GIVEN_NAMES)),
        last_words=gazetteers.FAMILY_NAMES,
        cues_before=words(
            "author contact customer dear name named patient regards signed sincerely"
        ),
        cues_after=words("asked lives replied said says wrote"),
    ),
)
