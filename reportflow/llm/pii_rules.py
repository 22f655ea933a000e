"""Candidate patterns and labelling rules for PII detection.

A *finder* proposes candidates of one PII kind. Three labelers vote 1, -1 or 0 (abstain) on each:
``regex`` checks its strict format and checksum, ``gazetteer`` checks lists of known values, and
``context`` checks the preceding words.

Patterns use possessive quantifiers and look-behinds where those do not change what matches, so
that long runs of letters or digits match in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

LABELERS = ("regex", "gazetteer", "context")
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name")
CONTEXT_CHARACTERS = 32

_NEVER_MATCH = "(?!)"

# Common given names that are not also ordinary words.
_GIVEN_NAMES = (
    "Ahmed|Alice|Amanda|Andrew|Anna|Anthony|Barbara|Brian|Carlos|Charles|Christopher|Daniel|David|"
    "Elizabeth|Emily|Emma|Fatima|Francisco|François|George|Hans|Isabelle|Jacques|James|Jane|Javier|"
    "Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|Kevin|Klaus|Laura|Linda|Lisa|Luis|"
    "Manuel|Margaret|Maria|María|Marie|Mary|Matthew|Michael|Michelle|Mohammed|Nancy|Olivia|"
    "Patricia|Paul|Peter|Philippe|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Steven|Susan|"
    "Thomas|William"
)
_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)"
_CAPITALISED = rf"(?!{_TITLE}\b)\p{{Lu}}\p{{Ll}}++"

# Known service-specific access key prefixes.
_KEY_PREFIXES = (
    r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-"
)
_SECRET_WORD = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_ASSIGNMENT = r"""["']? ?[=:] ?["']?"""

# Preceding keywords that indicate each PII kind, and those that indicate a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write to|mailto|correo|courriel",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex|credit|tarjeta|carte|kreditkarte",
    "phone": "phone|tel|telephone|call|fax|mobile|cell|telefon|téléphone|teléfono",
    "ssn": "ssn|social security",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer",
    "name": "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name|signed",
}
_NON_PII_KEYWORDS = (
    "version|release|isbn|order|invoice|serial|commit|checksum|sha1|sha256|md5"
)


@dataclass(frozen=True)
class Finder:
    """A rule that extracts ``pattern`` matches from texts passing the cheaper ``hint`` prefilter.

    ``is_sound`` is the validator behind the regex vote; null means abstain. The gazetteer votes
    for values that match ``listed`` and against those that match ``unlisted``. A ``base`` finder
    reports exactly the matches that pass validation; for other finders, the classifier decides.
    """

    kind: str
    pattern: str
    hint: str
    is_sound: Callable[[Column], Column]
    listed: str = _NEVER_MATCH
    unlisted: str = _NEVER_MATCH
    base: bool = False

    def votes(self, value: Column, left_context: Column) -> list[Column]:
        """Return the votes on ``value`` given its ``left_context``, in ``LABELERS`` order."""

        def is_preceded_by(keywords: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{keywords})(?: (?:is|at|on|me|us|number))*\W*$"
            )

        def vote(negative: Column, positive: Column) -> Column:
            return when(negative, -1).when(positive, 1).otherwise(0)

        return [
            coalesce(self.is_sound(value).cast("int") * 2 - 1, lit(0)),
            vote(value.rlike(self.unlisted), value.rlike(self.listed)),
            vote(
                is_preceded_by(_NON_PII_KEYWORDS),
                is_preceded_by(_CONTEXT_KEYWORDS[self.kind]),
            ),
        ]


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octet = r"(?>0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]))"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(extract_digits(value)), ""), weight_digit)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


def _is_ssn(value: Column) -> Column:
    return value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)")


def _is_iban(value: Column) -> Column:
    """Validate the mod-97 checksum (first four characters moved to the end, A-Z as 10-35)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_access_key(value: Column) -> Column:
    """Return true for an exact key format, else null (abstain), as long identifiers are common."""
    return when(
        value.rlike(r"^(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})$"), True
    )


def _looks_like_password(value: Column) -> Column:
    """Check that the value is not just a plain word."""
    return ~value.rlike(r"^\p{L}?\p{Ll}+\p{P}?$")


# Issuer prefixes of the major card networks.
_CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)"
# Calling codes of populous countries.
_CALLING_CODES = r"^\+(?:1|7|20|27|3[1-49]|4[1346-9]|5[2457]|6[1-3]|8[126]|9[0-2])"
_ONE_DIGIT_REPEATED = r"^\D*(\d)(?:\D*+\1)*+$"
_LOCAL_PART = "[A-Za-z0-9._%+-]"

FINDERS = (
    Finder(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
        listed=r"(?i)\.(?:com|org|net|edu|gov|io|uk|de|fr|es|ca)$",
        unlisted=r"(?i)^(?:no-?reply|postmaster)@|\.(?:png|jpe?g|gif|svg|[0-9]+)$",
        base=True,
    ),
    Finder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "[0-9]",
        _is_ip_address,
        listed=r"^(?:10\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.)",
        unlisted=r"^(?:0|127|255)\.",
        base=True,
    ),
    Finder(
        "card",
        r"[0-9](?:[\x20-]?+[0-9])++",
        "[0-9]",
        _is_card,
        listed=rf"(?=^.{{13}}){_CARD_ISSUERS}",
        unlisted=_ONE_DIGIT_REPEATED,
        base=True,
    ),
    Finder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "[0-9]",
        _is_phone,
        _CALLING_CODES,
        base=True,
    ),
    # The next two also match numbers that are adjacent to other digits or lack a calling code.
    Finder(
        "card",
        r"[0-9](?<![\w.-].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_card,
        listed=_CARD_ISSUERS,
        unlisted=f"^(?!{_CARD_ISSUERS})",
    ),
    Finder(
        "phone",
        r"(?=[+(2-9])(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])"
        r"[0-9]{3}[.-][0-9]{4}(?![\w-])",
        "[0-9]",
        _is_phone,
        listed=_CALLING_CODES,
        unlisted=_ONE_DIGIT_REPEATED,
    ),
    Finder(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_ssn,
        unlisted=_ONE_DIGIT_REPEATED,
    ),
    Finder(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
        _is_iban,
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|PL|PT|SE)",
    ),
    Finder(
        "secret",
        rf"(?<![\w-])(?:{_KEY_PREFIXES})[\w-]{{16,}}+",
        "AKIA|ASIA|AIza|[_-]",
        _is_access_key,
        listed=rf"^(?:{_KEY_PREFIXES})(?![a-z-]*+$)",
        unlisted="(?i)x{8}",
    ),
    Finder(
        "secret",
        rf"""(?<=[=: "'])(?<={_SECRET_WORD}{_ASSIGNMENT})[^\s"',;]{{6,}}+""",
        "[=:]",
        _looks_like_password,
        unlisted=r"(?i)^(?:changeme|password|example|redacted|your|x{4}|\*{4}|[<\[{$])",
    ),
    Finder(
        "name",
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])"
        rf"(?:(?<=\b{_TITLE}\.? ){_CAPITALISED}(?: {_CAPITALISED})?"
        rf"|(?=\p{{L}}++ \p{{Lu}})(?:{_GIVEN_NAMES})(?: {_CAPITALISED}){{1,2}})",
        r" \p{Lu}",
        lambda value: lit(None).cast("boolean"),
        listed=rf"^(?:{_GIVEN_NAMES})\b",
        unlisted=" (?:Street|Avenue|Road|Bay|Island|University|College|Hospital|Foundation|Inc)$",
    ),
)
