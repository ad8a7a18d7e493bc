"""PII detection using a single regular expression and check digit validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from clickstrata.llm.columns import let
from clickstrata.llm.names import GIVEN_NAMES, PARTICLES, TITLES

# API key prefixes of some well-known services.
KEY_PREFIXES = "AKIA|AIza|gh[opsu]_|sk-|xox[abp]-"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"

# Order matters: the first matching pattern determines a mention's kind.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
    rf"|[0-9A-Fa-f]{{4}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,13}",
    "secret": rf"(?:{KEY_PREFIXES})[\w-]{{16,}}+",
}

# Every structured entity has a digit or one of these symbols near its start. This lookahead lets
# most words skip the long list of alternatives.
_CANDIDATE_LOOKAHEAD = r"(?=\p{L}*+(?:[\d@_%+(:/-]|\.[\p{L}\d]))"
_ASSIGNED_SECRET = (
    r"""(?<=[=:"' ])(?=[\w+/-]{16})"""
    r"""(?<=(?i:token|secret|key|password)["']? {0,2}[=:] {0,2}["']?|Bearer )[\w+/-]++={0,2}"""
)
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_STRUCTURED_ENTITY = f"{_CANDIDATE_LOOKAHEAD}(?:{'|'.join(_ENTITY_PATTERNS.values())})|{_ASSIGNED_SECRET}"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME_WORD = r"\p{Lu}\p{Ll}\p{L}*+"
_ANY_TITLE, _ANY_GIVEN, _ANY_PARTICLE = (
    f"(?:{'|'.join(words)})" for words in (TITLES, _ALL_GIVEN_NAMES, PARTICLES)
)

# A single, optionally hyphenated name with any leading initials and particles. Excludes titles.
_NAME_PART = (
    rf"(?:\p{{Lu}}\. ?|{_ANY_PARTICLE} ){{0,3}}+(?!{_ANY_TITLE}{_END})"
    rf"(?:[OD]['’])?{_NAME_WORD}(?:-{_NAME_WORD})?"
)
_NAME_LOOKAHEAD = rf"(?=\p{{Lu}}\p{{Ll}}++(?:-|\.? )(?:\p{{Lu}}|{_ANY_PARTICLE} ))"
_NAME_PREFIX = (
    rf"(?:(?:{_ANY_TITLE}\.? ){{1,3}}+|(?={_ANY_GIVEN}(?:-{_NAME_WORD})? {_NAME_PART}))"
)
_FULL_NAME = (
    rf"{_NAME_LOOKAHEAD}{_START}{_NAME_PREFIX}"
    rf"((?:{_ANY_GIVEN} (?={_NAME_PART})){{0,3}}+{_NAME_PART}(?: {_NAME_PART})?){_END}"
)


def extract_pii_mentions(text: Column) -> Column:
    """Return the PII mentions in `text` in order, each with `place`, `mention`, `kind` and `value`.

    Kinds are email, phone, card, iban, ssn, ipv4, ipv6, secret, given_name and surname. A name
    must follow a title or a known given name at least once, and is then matched throughout the
    text. Up to two capitalised words in that position count as surnames, so a surname after an
    unlisted given name is still detected; initials and particles are skipped. Card numbers and
    IBANs with invalid check digits are dropped. `value` is the normalised form, shared by all
    formats of the same entity. Each mention is at index `2 * place + 1` of `pieces(text)`.
    """

    def build_mention_struct(mention: Column, index: Column) -> Column:
        return let(
            _classify_mention(mention),
            lambda kind: struct(
                index.alias("place"),
                mention.alias("mention"),
                kind.alias("kind"),
                _value(mention, kind).alias("value"),
            ),
        )

    def is_valid(candidate: Column) -> Column:
        value = candidate["value"]
        return (
            when(candidate["kind"] == "card", value == with_luhn_digit(value))
            .when(candidate["kind"] == "iban", value == with_iban_digits(value))
            .otherwise(True)
        )

    matches = regexp_extract_all(text, _build_mention_pattern(text), 0)
    return F.filter(transform(matches, build_mention_struct), is_valid)


def pieces(text: Column) -> Column:
    """Split `text` into alternating plain text segments and candidate mentions."""

    def split_keeping_matches(pattern: Column) -> Column:
        pairs = zip_with(
            split(text, pattern),
            regexp_extract_all(text, pattern, 0),
            lambda plain_text, match: array(plain_text, coalesce(match, lit(""))),
        )
        return flatten(pairs)

    return let(_build_mention_pattern(text), split_keeping_matches)


def with_luhn_digit(digits: Column) -> Column:
    """Return `digits` with the last digit replaced by the Luhn check digit of the others."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    payload = left(digits, length(digits) - 1)
    terms = transform(regexp_extract_all(reverse(payload), lit(r"\d"), 0), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def with_iban_digits(iban: Column) -> Column:
    """Return `iban`, which must have no spaces, with its two check digits recomputed (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    country = substring(iban, 1, 2)
    account = substring(iban, 5, length(iban))
    rotated = regexp_extract_all(concat(account, country, lit("00")), lit("."), 0)
    check_digits = 98 - aggregate(rotated, lit(0), update_remainder)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches structured entities and each word of the names found in `text`."""
    full_names = array_join(regexp_extract_all(text, lit(_FULL_NAME), 1), " ")
    name_words = array_distinct(regexp_extract_all(full_names, lit(_NAME_WORD), 0))
    case_variants = transform(
        name_words, lambda word: concat_ws("|", word, upper(word))
    )
    alternatives = concat_ws("|", lit(_STRUCTURED_ENTITY), case_variants)
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def _classify_mention(mention: Column) -> Column:
    return coalesce(
        *(
            when(mention.rlike(rf"\A(?:{pattern})\z"), kind)
            for kind, pattern in _ENTITY_PATTERNS.items()
        ),
        when(mention.rlike(rf"(?iu)\A{_ANY_GIVEN}\z"), "given_name"),
        when(mention.rlike(r"\A\p{Lu}\p{L}+\z"), "surname"),
        lit("secret"),
    )


def _value(mention: Column, kind: Column) -> Column:
    without_separators = lower(regexp_replace(mention, "[ .()-]", ""))
    return (
        when(kind.isin("phone", "card", "iban", "ssn"), without_separators)
        .when(kind == "secret", mention)
        .otherwise(lower(mention))
    )
