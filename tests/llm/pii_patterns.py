"""Regex-based reference implementation for detecting the base PII spans."""

import re


def _passes_luhn(digits):
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and _passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def expected_pii_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
