"""PII detection rules: candidate regexes, and the labelers that vote on each candidate.

Labelers read a candidate's ``value`` and its ``before`` and ``after`` context. The patterns use
possessive quantifiers and match only from the start of a run, so a long run of letters or digits
is scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    rtrim,
    sequence,
    split,
    substring,
    substring_index,
    when,
)

# Gazetteers: common given names, final words of non-person names, email providers, and role-based
# mailboxes.
GIVEN_NAMES = (
    "Ahmed Aisha Alejandro Alexander Ali Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony "
    "Antonio Barbara Brian Camille Carlos Carmen Catherine Charles Chloé Christine Christopher "
    "Claire Claudia Daniel David Diego Dmitri Elena Elizabeth Emily Emma Eric Eva Fatima Fernando "
    "Francisco François George Giulia Giuseppe Hannah Hans Helen Hiroshi Ibrahim Isabel Ivan "
    "James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Kevin "
    "Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Marco Margaret Maria María Marie Martin "
    "Mary Matthew Mehmet Michael Michel Miguel Mohammed Monika Nathalie Nicolas Olga Oliver Olivia "
    "Omar Pablo Patricia Paul Pedro Peter Philippe Pierre Priya Rahul Richard Robert Sabine Sandra "
    "Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang Yuki"
)
NON_PERSON_WORDS = (
    "Bank City Company Foundation Group Inc License Ltd Public States University"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster"
)
# Context cues: words that precede a person's name, and words that precede a non-PII number.
TITLES = "Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
NON_PII_CUES = (
    "build checksum commit hash invoice isbn md5 order release serial sha version"
)
# Street types that follow the street name, and those that precede it.
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way"
STREET_PREFIXES = "[Aa]venida [Aa]venue [Bb]oulevard [Cc]alle [Rr]ue"

NEVER_MATCH_PATTERN = "(?!)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _digits() -> Column:
    return col("digits")


def _passes_luhn() -> Column:
    def add_digit(total: Column, pos_from_end: Column) -> Column:
        digit = substring(_digits(), -pos_from_end, 1).try_cast("int")
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return total + when(pos_from_end % 2 == 0, doubled).otherwise(digit)

    return aggregate(sequence(lit(1), length(_digits())), lit(0), add_digit) % 10 == 0


def _is_card_number(min_digits: int) -> Column:
    return length(_digits()).between(min_digits, 19) & _passes_luhn()


def _is_ip_address() -> Column:
    return forall(split("value", r"\."), lambda octet: octet.try_cast("double") <= 255)


def _has_phone_length() -> Column:
    return length(_digits()).between(8, 15)


def _looks_random() -> Column:
    """Check for a 16-character alphanumeric run; null for pure hex, which may be a checksum."""
    value = col("value")
    return when(value.rlike("[^0-9A-Fa-f]"), value.rlike("[A-Za-z0-9]{16}"))


def _matches_pattern(pattern: str) -> Callable[[], Column]:
    return lambda: col("value").rlike(pattern)


class Detector(NamedTuple):
    """A candidate regex for one kind of PII, with the labeler rules for its matches.

    Attributes:
        hint: Cheap prefilter regex that every text with a match satisfies; other texts are skipped.
        is_certain: Whether a match is PII regardless of the labeler votes.
        is_well_formed: The format labeler's check; the labeler abstains when it is null.
        listed, excluded: Gazetteer patterns on the value that vote for and against, respectively.
        cues: Keywords that trigger a positive context vote when they closely precede the value.
    """

    kind: str
    pattern: str
    hint: str
    cues: str
    is_well_formed: Callable[[], Column] = lambda: lit(None).cast("boolean")
    is_certain: Callable[[], Column] = lambda: lit(False)
    listed: str = NEVER_MATCH_PATTERN
    excluded: str = NEVER_MATCH_PATTERN


_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_IP_CUES = "address client host ip login"
_PASSWORD_CUES = "contraseña passphrase passwd password passwort pwd"
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact correo courriel email mail reach write",
        is_well_formed=_matches_pattern(r"\.[A-Za-z]{2,24}\z"),
        is_certain=lambda: lit(True),
        listed=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}[0-9]*\.",
        excluded=f"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        cues=_IP_CUES,
        is_well_formed=_is_ip_address,
        is_certain=_is_ip_address,
        excluded=r"^(?:0|10|127|192\.168|255)\.",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        is_well_formed=lambda: _is_card_number(13),
        is_certain=lambda: _is_card_number(16),
        listed=r"^(?=.{13})(?:3[47]|4|5[1-5]|6011|65)",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        is_well_formed=_has_phone_length,
        is_certain=_has_phone_length,
        listed=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)\b",
    ),
    Detector(
        "phone",
        r"(?<![0-9.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        is_well_formed=_matches_pattern(r"^(?:\(|0|[2-9][0-9]{2}[.-][0-9]{3}[.-])"),
        excluded=r"^\(?8(?:00|77|88)\b",
    ),
    Detector(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="[0-9]",
        cues="security ssn taxpayer",
        is_well_formed=_matches_pattern("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    Detector(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        hint="[0-9]",
        cues="account compte cuenta iban konto",
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|PL|PT|SE)",
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        hint="[0-9]",
        cues="bearer credential key password secret token",
        is_well_formed=_looks_random,
        listed="^(?:AKIA|ghp_|glpat-|sk[_-]|xox[bp]-)",
    ),
    Detector(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_regex_alternation(TITLES)} )\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}}++",
        hint=" ",
        cues=f"{TITLES} author name signed",
        listed=f"^{_regex_alternation(GIVEN_NAMES)} ",
        excluded=rf" {_regex_alternation(NON_PERSON_WORDS)}\z",
    ),
    Detector(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        hint=":",
        cues=_IP_CUES,
        is_well_formed=_matches_pattern(
            r"^(?:\w+:){7}\w+\z|^(?=.*[0-9])(?:\w+:)+(?::\w+)+\z"
        ),
        excluded="(?i)^fe80:",
    ),
    Detector(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}+[a-z]?,? (?:(?:{_NAME_WORD_PATTERN} ){{1,3}}{_regex_alternation(STREET_SUFFIXES)}\b"
        rf"|{_regex_alternation(STREET_PREFIXES)}(?: \p{{Ll}}{{2,3}}){{0,2}}(?: {_NAME_WORD_PATTERN}){{1,3}})"
        rf"|(?<!\p{{L}})(?:\p{{Lu}}\p{{Ll}}{{2,20}}(?:straße|strasse|weg|platz|allee)"
        rf"|{_regex_alternation(STREET_PREFIXES)}(?: {_NAME_WORD_PATTERN}){{1,3}},?) [0-9]{{1,4}}+[a-z]?\b",
        hint="[0-9]",
        cues="address adresse anschrift deliver dirección lives ship",
        is_well_formed=_matches_pattern(r"(?<![0-9])[1-9]"),
    ),
    Detector(
        "secret",
        r"(?<=[:=\"' ])(?<=[:=][ \"']{0,2})"
        rf"(?<=(?iu:{_regex_alternation(_PASSWORD_CUES)})[\"']? ?[:=] ?[\"']?)[^\s\"']{{4,}}+",
        hint="[:=]",
        cues=_PASSWORD_CUES,
        is_well_formed=_matches_pattern(r"^(?![$<{*%])"),
        excluded=r"(?i)^(?:[$<{*%]|(?:none|null|required|x+)\W*\z)",
    ),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))


def dispatch_by_detector(build_expr: Callable[[Detector], Column]) -> Column:
    """Evaluate ``build_expr`` for the detector whose index is in the ``detector`` column."""
    return coalesce(
        *(
            when(col("detector") == detector_index, build_expr(detector))
            for detector_index, detector in enumerate(DETECTORS)
        )
    )


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote: 1 for PII, -1 for not PII, 0 to abstain."""
    value = col("value")
    before = col("before")
    after = col("after")

    def vote(is_positive: Column, is_negative: Column) -> Column:
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def is_preceded_by(words: str, max_distance: int) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}}).{{0,{max_distance}}}\z"
        )

    well_formed = dispatch_by_detector(lambda detector: detector.is_well_formed())
    lacks_word_boundary = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(
        r"^[\p{L}\p{N}]"
    )
    is_repetitive = value.rlike(r"^(\S++) \1\z") | _digits().rlike(r"^(.)\1{6,}+\z")
    return {
        "by_format": vote(well_formed, ~well_formed),
        "by_repetition": vote(lit(False), is_repetitive),
        "by_gazetteer": vote(
            dispatch_by_detector(lambda detector: value.rlike(detector.listed)),
            dispatch_by_detector(lambda detector: value.rlike(detector.excluded)),
        ),
        "by_cue": vote(
            dispatch_by_detector(lambda detector: is_preceded_by(detector.cues, 16)),
            is_preceded_by(NON_PII_CUES, 8),
        ),
        "by_boundary": vote(lit(False), lacks_word_boundary),
    }


def span_features() -> dict[str, Column]:
    """Return boolean candidate features that no labeler votes on."""
    value, before = col("value"), col("before")
    return {
        "is_quoted": before.rlike(r"[\"'<]\z"),
        "is_assigned": before.rlike(r"[:=]\W{0,3}\z"),
        "is_short": length(value) < 8,
        "is_grouped": value.rlike("[ -]"),
    }


def span_categorical_features(n_buckets: int) -> dict[str, Column]:
    """Return hash-bucketed features for a candidate's preceding word and character shape."""
    shape = col("value")
    for pattern, symbol in {r"\p{Ll}++": "a", r"\p{Lu}++": "A", "[0-9]": "9"}.items():
        shape = regexp_replace(shape, pattern, symbol)
    previous_word = lower(substring_index(rtrim("before"), " ", -1))
    return {
        "word_before": pmod(F.hash(previous_word), n_buckets),
        "shape": pmod(F.hash(shape), n_buckets),
    }
