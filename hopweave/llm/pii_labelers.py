"""What may be personal data, and the regex, gazetteer and context labelers that vote on each candidate.

Patterns use possessive quantifiers and look-behinds so that long runs cause neither backtracking nor deep recursion.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from hopweave.llm.weak_labels import vote


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, street types, top-level domains, access key prefixes, titles and salutations, and
# capitalised words that are rarely part of a person's name.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Daniel David Elizabeth Emma Fatima Francisco "
    "Hans Isabel Isabelle James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Manuel Maria "
    "María Marie Mary Michael Michel Mohammed Monika Nathalie Patricia Paul Peter Philippe Pierre Priya Richard Robert "
    "Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
_STREET_WORDS = _any_of(
    "Ave Avenue Blvd Boulevard Calle Court Drive Lane Place Rd Road Rue St Straße Street Way"
)
_TOP_LEVEL_DOMAINS = _any_of(
    "at be ca ch com de edu es eu fr gov info io it net nl org uk us"
)
_KEY_PREFIXES = _any_of("AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-")
_TITLES = _any_of(
    "Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
)
_NON_PII_WORDS = _any_of(
    "Airport Bank Church City College Company Foundation Hospital Inc Institute License Museum School The University"
)

# Context keywords that precede a non-PII number or code, and those that precede a credential.
_NON_PII_CUES = _any_of(
    "build checksum commit doi hash invoice isbn md5 order release serial sha1 sha256 version"
)
_CREDENTIAL_CUES = _any_of("bearer key passwd password pwd secret token")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_card(value: Column) -> Column:
    """Validate length and Luhn checksum: every second digit from the right counts as the digit sum of its double."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), total % 10 == 0
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum: with its first four characters moved to the end, an IBAN is 1 modulo 97."""
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


class PiiType(NamedTuple):
    """One kind of personal data.

    `pattern` proposes candidates, in texts that hold a match of the cheaper `needs`. The other fields feed the
    labelers: `check` validates a candidate, `shape` is its usual form, `listed` finds gazetteer entries in it, and
    `cues` are words that announce it. For a `base` kind the check alone decides, and votes only serve training.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    check: Callable[[Column], Column] | None = None
    shape: str | None = None
    listed: str | None = None
    base: bool = False


PII_TYPES = (
    PiiType(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_any_of("contact correo courriel email mail write"),
        check=lambda value: lit(True),
        shape=r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{_TOP_LEVEL_DOMAINS}$",
        base=True,
    ),
    PiiType(
        "ip",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues=_any_of("address client host ip login server"),
        check=_is_valid_ip,
        shape=r"^[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]?|1[0-9]{2}|2[0-5][0-9])){3}$",
        base=True,
    ),
    PiiType(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        cues=_any_of("amex card carte karte kreditkarte mastercard tarjeta visa"),
        check=_is_valid_card,
        shape=r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=r"^(?:3[47]|4[0-9]|5[1-5]|6[05]).{12,21}$",
        base=True,
    ),
    PiiType(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
        check=lambda value: length(_extract_digits(value)).between(10, 15),
        shape=r"^\+[1-9][0-9]{0,2} \(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$",
        base=True,
    ),
    PiiType(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?:\([0-9]{3}\) ?|[0-9](?<![\w.-].)[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        cues=_any_of("call fax mobile phone tel telefon teléfono téléphone"),
        shape=r"^\(?[2-9]",
    ),
    PiiType(
        "ssn",
        needs="[0-9]",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cues=_any_of("security ssn"),
        check=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    PiiType(
        "iban",
        needs="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        cues=_any_of("account compte cuenta iban konto"),
        check=_is_valid_iban,
    ),
    PiiType(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        cues=_CREDENTIAL_CUES,
        shape=r"^(?=.*[a-z])(?=.*[A-Z]).{24,}$",
        listed=rf"^{_KEY_PREFIXES}.{{12}}",
    ),
    PiiType(
        "address",
        needs="[0-9]",
        pattern=r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,3}",
        cues=_any_of("address adresse dirección lives ship wohnt"),
        listed=rf" {_STREET_WORDS}(?: |$)",
    ),
    PiiType(
        "name",
        needs=r"\p{Lu}",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues=_any_of(
            "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed"
        ),
        listed=rf"(?:^| ){_GIVEN_NAMES} ",
    ),
)

LABELERS = (
    "checksum",
    "shape",
    "gazetteer",
    "stop_list",
    "cue",
    "counter_cue",
    "boundary",
)
AUX_FEATURES = ("assigned", "starts_sentence", "long")


def votes(pii_type: PiiType, value: Column, before: Column, after: Column) -> Column:
    """Return the votes of `LABELERS` on a candidate, given the text immediately before and after it."""

    def matches(pattern: str | None) -> Column | None:
        return value.rlike(pattern) if pattern else None

    def preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){cues}(?: (?:at|is|me|no|number|on|to|us)){{0,2}}\W{{1,5}}\z"
        )

    is_valid = pii_type.check(value) if pii_type.check else lit(None).cast("boolean")
    return array(
        coalesce(2 * is_valid.cast("int") - 1, lit(0)),
        vote(matches(pii_type.shape), value.rlike(r"^\W*+(\w)(?:\1|\W)*+$")),
        vote(matches(pii_type.listed)),
        vote(negative=value.rlike(rf"(?:^| ){_NON_PII_WORDS}(?: |$)")),
        vote(preceded_by(pii_type.cues)),
        vote(negative=preceded_by(_NON_PII_CUES)),
        vote(
            negative=before.rlike(r"(?:[\p{L}0-9]|[0-9][.,])\z")
            | after.rlike(r"^(?:[\p{L}0-9@]|[.,][0-9])")
        ),
    )


def extract_aux_features(value: Column, before: Column) -> Column:
    """Return `AUX_FEATURES` as 0/1 flags. They are inputs to the span classifier only; no labeler votes on them."""
    flags = (
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"(?:^|[.!?] |\n)\z"),
        length(value) >= 12,
    )
    return array(*[flag.cast("int") for flag in flags])
