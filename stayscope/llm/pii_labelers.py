"""PII candidate patterns and the weak labelers that vote on their matches.

Each pattern generates candidate spans. Four labelers then vote 1 (PII), -1 (not PII) or 0 (abstain):
a stricter regex, a checksum or range check, a gazetteer, and the context around the span.
The patterns use possessive quantifiers and lookbehinds, so they run in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_TYPES = ("email", "ip", "card", "phone", "iban", "national_id", "address", "name")
LABELERS = ("layout", "check", "gazetteer", "context")

# Gazetteers, written as regex alternations.
_MAIL_PROVIDERS = (
    "aol|fastmail|gmail|gmx|hotmail|icloud|outlook|proton|protonmail|yahoo|yandex"
)
_COMMON_TLDS = "com|de|edu|es|eu|fr|gov|info|io|net|nl|org|uk"
_FILE_EXTENSIONS = "css|gif|jpeg|jpg|js|png|svg"
# Issuer prefixes and lengths of Visa, Mastercard, American Express, Diners Club, JCB and Discover cards.
_CARD_RANGES = r"4\d{15}|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[068]\d{12}|35\d{14}|6(?:011|5\d\d)\d{12}"
_CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_STREET_SUFFIXES = "Ave|Avenue|Blvd|Boulevard|Close|Court|Drive|Lane|Place|Rd|Road|Square|St|Street|Terrace|Way"
_GIVEN_NAMES = (
    "Ahmed|Alice|Andrew|Anna|Antonio|Barbara|Camille|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|Fatima|"
    "François|George|Hans|Isabel|Jacques|James|Jane|Javier|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Klaus|"
    "Laura|Linda|Lukas|Maria|María|Marie|Mary|Matthew|Michael|Miguel|Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|"
    "Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
_NOT_SURNAMES = f"{_STREET_SUFFIXES}|Bank|City|College|Company|Foundation|Hotel|Inc|License|Ltd|Park|University"
_TITLES = "dear|dr|frau|herr|madame|miss|monsieur|mr|mrs|ms|prof|señor|señora"
# Keywords that precede a non-personal identifier, and units that follow a quantity.
_NON_PII_NUMBER_KEYWORDS = (
    "build|chapter|invoice|isbn|order|part|release|section|serial|sku|tracking|version"
)
_UNITS = "bytes|dollars|eur|euros|kg|km|usd"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NEVER_MATCH = "(?!)"


def _extract_digits(surface: Column) -> Column:
    return F.regexp_replace(surface, "[^0-9]", "")


def _passes_luhn(surface: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        number = digit.cast("int") * (index % 2 + 1)
        return F.when(number > 9, number - 9).otherwise(number)

    weighted_digits = F.transform(
        F.reverse(F.regexp_extract_all(surface, F.lit("[0-9]"), 0)), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: (acc + x) % 10) == 0


def _passes_mod_97(surface: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(surface, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _vote(is_negative: Column, is_positive: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


@dataclass(frozen=True)
class PiiPattern:
    """Detection and labeling rules for one format of a PII type.

    ``pattern`` runs only on texts containing ``trigger``, a prefilter that every match satisfies. Matches
    become candidates if they also match ``candidate``. ``layout`` and ``gazetteer`` are (positive, negative)
    regex pairs; the positive one takes precedence if both match. ``cues`` are context keywords that
    precede the span. A ``certain`` match is treated as PII regardless of the votes.
    """

    kind: str
    trigger: str
    pattern: str
    cues: str
    candidate: str = ""
    layout: tuple[str, str] = (_NEVER_MATCH, _NEVER_MATCH)
    gazetteer: tuple[str, str] = (_NEVER_MATCH, _NEVER_MATCH)
    check: Callable[[Column], Column] = lambda surface: F.lit(0)
    certain: Callable[[Column], Column] = lambda surface: F.lit(False)

    def votes(self, match: Column) -> list[Column]:
        """Return each labeler's vote on a match, in ``LABELERS`` order."""
        surface = match["surface"]
        gazetteer_key = _extract_digits(surface) if self.kind == "card" else surface
        layout_vote, gazetteer_vote = (
            F.when(text.rlike(positive_regex), 1)
            .when(text.rlike(negative_regex), -1)
            .otherwise(0)
            for text, (positive_regex, negative_regex) in (
                (surface, self.layout),
                (gazetteer_key, self.gazetteer),
            )
        )
        filler_regex = r"(?:\W+(?:address|at|is|me|no|number|on|to|us))*\W*$"
        has_non_pii_keyword = match["before"].rlike(
            rf"(?iU)\b(?:{_NON_PII_NUMBER_KEYWORDS}){filler_regex}"
        )
        has_unit = match["after"].rlike(rf"(?i)^ ?(?:{_UNITS})\b")
        context_vote = _vote(
            has_non_pii_keyword | has_unit,
            match["before"].rlike(rf"(?iU)\b(?:{self.cues}){filler_regex}"),
        )
        return [layout_vote, self.check(surface), gazetteer_vote, context_vote]


def _is_ip(surface: Column) -> Column:
    return surface.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_card(surface: Column) -> Column:
    return F.length(_extract_digits(surface)).between(16, 19) & _passes_luhn(surface)


def _is_phone(surface: Column) -> Column:
    return F.length(_extract_digits(surface)).between(8, 15)


def _make_binary_labeler(
    predicate: Callable[[Column], Column],
) -> Callable[[Column], Column]:
    return lambda surface: F.when(predicate(surface), 1).otherwise(-1)


_DIGIT = "[0-9]"
_MAIL_KEYWORDS = "contact|correo|courriel|e-?mail|mailto|write"
_MAIL_GAZETTEER = (
    rf"(?i)\b(?:{_MAIL_PROVIDERS})\b|\b(?:{_COMMON_TLDS})$",
    rf"(?i)\b(?:{_FILE_EXTENSIONS})$",
)
_IP_KEYWORDS = "client|host|ip|ipv4|ipv6|server"
_PHONE_KEYWORDS = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"

PII_PATTERNS = (
    PiiPattern(
        "email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_KEYWORDS,
        layout=(r"\.[A-Za-z]{2,}$", ""),
        gazetteer=_MAIL_GAZETTEER,
        certain=lambda surface: F.lit(True),
    ),
    PiiPattern(
        "email",
        trigger=r"[\[(]at",
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        cues=_MAIL_KEYWORDS,
        layout=(r"\W[A-Za-z]{2,6}$", ""),
        gazetteer=_MAIL_GAZETTEER,
    ),
    PiiPattern(
        "email",
        trigger=" dot ",
        pattern=rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ at [\w-]++(?: dot [\w-]++)++",
        cues=_MAIL_KEYWORDS,
        gazetteer=_MAIL_GAZETTEER,
    ),
    PiiPattern(
        "ip",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues=_IP_KEYWORDS,
        gazetteer=(_NEVER_MATCH, r"^(?:0|127|255)\."),
        check=_make_binary_labeler(_is_ip),
        certain=_is_ip,
    ),
    PiiPattern(
        "ip",
        trigger=":",
        pattern=r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?![\w:])",
        cues=_IP_KEYWORDS,
        layout=(r"::|(?::\w+){7}", ""),
        gazetteer=(r"^[23]\w{3}:", "(?i)^fe80:"),
    ),
    PiiPattern(
        "card",
        trigger=_DIGIT,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="amex|card|carte|credit|kreditkarte|mastercard|tarjeta|visa",
        candidate=r"^(?:[0-9][ -]?){13,19}$",
        layout=(r"^\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})$", "[ -]"),
        gazetteer=(f"^(?:{_CARD_RANGES})$", ""),
        check=lambda surface: _vote(
            ~_passes_luhn(surface), F.length(_extract_digits(surface)) >= 16
        ),
        certain=_is_card,
    ),
    PiiPattern(
        "phone",
        trigger=_DIGIT,
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_KEYWORDS,
        gazetteer=(rf"^\+(?:{_CALLING_CODES})\D", r"^\+0"),
        check=_make_binary_labeler(_is_phone),
        certain=_is_phone,
    ),
    PiiPattern(
        "phone",
        trigger=_DIGIT,
        pattern=r"(?=[(0-9])(?<![\w+.-]|\d )(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w|[ .-]\d)",
        cues=_PHONE_KEYWORDS,
        layout=(
            r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
            r"^[1-9]\d{1,2}([ .])\d{3}\1\d{3}$",
        ),
    ),
    PiiPattern(
        "iban",
        trigger=_DIGIT,
        pattern=r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b",
        cues="account|compte|cuenta|iban|konto",
        gazetteer=(f"^(?:{_IBAN_COUNTRIES})", ""),
        check=_make_binary_labeler(_passes_mod_97),
    ),
    PiiPattern(
        "national_id",
        trigger=_DIGIT,
        pattern=r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?![\w-])",
        cues="social security|ssn|tax id",
        layout=(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)", ""),
    ),
    PiiPattern(
        "address",
        trigger=_DIGIT,
        pattern=r"\d(?<![\w.-].)\d{0,4}[A-Za-z]?(?: \p{Lu}\p{Ll}++){2,4}",
        cues="deliver|lives?|living|resides|ship",
        gazetteer=(rf" (?:{_STREET_SUFFIXES})\b", ""),
    ),
    PiiPattern(
        "name",
        trigger="",
        pattern=(
            rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++ (?:\p{{Lu}}\. )?(?!(?i:{_TITLES})\b)"
            rf"{_CAPITALISED}(?:-{_CAPITALISED})?+(?! ?{_CAPITALISED})"
        ),
        cues=f"{_TITLES}|name|regards|signed",
        layout=(r" \p{Lu}\. ", r"^(\p{L}+) \1$"),
        gazetteer=(
            rf"^(?:{_GIVEN_NAMES}) (?!(?:{_NOT_SURNAMES})$)",
            rf" (?:{_NOT_SURNAMES})$",
        ),
    ),
)
