"""Regex patterns, gazetteers and labeling functions for PII detection.

Patterns use Java regex syntax. They use possessive quantifiers and anchored starts so that a run of
a million digits or letters causes neither a stack overflow nor quadratic backtracking.
"""

from __future__ import annotations

from typing import NamedTuple

# PII kinds detected by regex and validation alone, without labeling functions.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora"
)
# Capitalised words that often precede a name but are not part of it.
NAME_LEAD_IN_WORDS = (
    "Ask Call Contact Dear Email From Hello Hi Meet Patient Thanks The To With"
)
# Common given and family names in the same languages.
GIVEN_NAMES = """Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier Jean Jennifer John José
    Joseph Juan Julia Klaus Laura Linda Lucía Lukas Manuel Maria María Marie Mary Michael Michel
    Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang"""
FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García
    González Hoffmann Johnson Jones Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau
    Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner
    Weber Williams Wilson"""
# Words that indicate the name of a place, organisation or document.
NON_PERSON_WORDS = """Agreement Association Bank City College Commons Company Corporation County East
    Foundation Hospital Inc Institute Lake License Ltd New North Public Republic River School
    South States United University West"""
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Rue Street St Way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
TOP_LEVEL_DOMAINS = "at ch com de edu es eu fr gov info io net org uk"
ROLE_MAILBOXES = (
    "admin contact help info no-reply noreply office sales support webmaster"
)
# API key prefixes of widely used services.
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
# Common IBAN country codes.
ACCOUNT_COUNTRIES = "AT BE CH DE ES FR PL PT"


class LabelingFunction(NamedTuple):
    """A rule that votes 1 or -1 if its pattern matches a span's ``value`` or ``before`` context."""

    name: str
    vote: int
    reads: str
    pattern: str


class EntityRules(NamedTuple):
    """A high-recall pattern for candidate spans and the labeling functions that vote on them."""

    proposal: str
    labelers: tuple[LabelingFunction, ...]


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _regex_labeler(name: str, vote: int, pattern: str) -> LabelingFunction:
    return LabelingFunction(f"regex: {name}", vote, "value", f"^(?:{pattern})$")


def _gazetteer_labeler(
    name: str, vote: int, prefix: str, words: str, suffix: str
) -> LabelingFunction:
    return LabelingFunction(
        f"gazetteer: {name}", vote, "value", prefix + _build_alternation(words) + suffix
    )


def _context_labeler(
    name: str, vote: int, words: str, max_gap: int = 16
) -> LabelingFunction:
    pattern = (
        rf"(?iu)(?<!\p{{L}}){_build_alternation(words)}(?!\p{{L}}).{{0,{max_gap}}}\z"
    )
    return LabelingFunction(f"context: {name}", vote, "before", pattern)


_NAME_PATTERN = r"\p{Lu}\p{Ll}++"
_AT_PATTERN = r"(?:@| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"

# Order matters: if several candidate patterns match at the same offset, the first takes precedence.
WEAK_SUPERVISION_RULES = {
    "contact": EntityRules(
        rf"[\p{{L}}\p{{N}}._%+-]{{1,64}}+{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN})++",
        (
            _regex_labeler("ends in letters", 1, r".+[^\p{L}\p{N}-]\p{L}{2,}"),
            _regex_labeler("file or version", -1, r".+\.(?:png|jpe?g|gif|svg|[0-9]+)"),
            _gazetteer_labeler(
                "mail provider", 1, _AT_PATTERN, MAIL_PROVIDERS, r"\P{L}"
            ),
            _gazetteer_labeler(
                "top-level domain", 1, _DOT_PATTERN, TOP_LEVEL_DOMAINS, "$"
            ),
            _gazetteer_labeler("role mailbox", -1, "^", ROLE_MAILBOXES, _AT_PATTERN),
            _context_labeler(
                "invites mail", 1, "contact correo courriel email mail reach write"
            ),
        ),
    ),
    "number": EntityRules(
        r"(?:[+(]|[A-Z]{2})?+[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+(?![\p{L}\p{N}])",
        (
            _regex_labeler(
                "telephone",
                1,
                r"(?:\+\d{1,3} ?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            ),
            _regex_labeler("social security", 1, r"\d{3}-\d{2}-\d{4}"),
            _regex_labeler(
                "bank account", 1, r"[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?"
            ),
            _regex_labeler(
                "decimal or years", -1, r"\d++\.\d++|[12]\d{3} ?- ?[12]\d{3}"
            ),
            _gazetteer_labeler("bank country", 1, "^", ACCOUNT_COUNTRIES, r"\d"),
            _context_labeler(
                "telephone",
                1,
                "call cell fax mobile phone tel telefon teléfono téléphone",
            ),
            _context_labeler(
                "identity", 1, "account born card dob iban konto passport ssn"
            ),
            _context_labeler(
                "catalogue",
                -1,
                "build doi invoice isbn issn order page sku total version",
            ),
        ),
    ),
    "address": EntityRules(
        rf"[0-9]{{1,5}}+(?: {_NAME_PATTERN}){{2,4}}+",
        (
            _regex_labeler("starts with a year", -1, r"(?:19|20)\d\d .+"),
            _gazetteer_labeler("street type", 1, " ", STREET_TYPES, "(?: |$)"),
            _context_labeler(
                "residence", 1, "address adresse deliver lives resides ship vive wohnt"
            ),
            _context_labeler("citation", -1, "article chapter figure section table"),
        ),
    ),
    "secret": EntityRules(
        r"(?=[A-Za-z_-]{0,64}+[0-9])[A-Za-z0-9_-]{16,}+",
        (
            _regex_labeler(
                "random-looking", 1, r"[0-9a-f]{32,}+|(?:\D*+\d++(?=\D)){3}.+"
            ),
            _regex_labeler("readable slug", -1, r"(?:[a-z]++[-_]){2}.+"),
            _gazetteer_labeler("key prefix", 1, "^", KEY_PREFIXES, ""),
            _context_labeler(
                "credential", 1, "apikey bearer key passwd password secret token"
            ),
            _context_labeler(
                "digest", -1, "checksum commit digest hash md5 revision sha1 sha256"
            ),
        ),
    ),
    "person": EntityRules(
        rf"(?={_NAME_PATTERN})(?:(?={_NAME_PATTERN} \p{{Lu}})(?!{_build_alternation(f'{TITLES} {NAME_LEAD_IN_WORDS}')} )"
        rf"{_NAME_PATTERN}(?: (?!{_build_alternation(TITLES)}\b){_NAME_PATTERN}){{1,2}}+"
        rf"|{_build_alternation(TITLES)}\.?(?: {_NAME_PATTERN}){{1,3}}+)",
        (
            _regex_labeler("titled", 1, rf"{_build_alternation(TITLES)}\.? .+"),
            _regex_labeler("one word repeated", -1, r"(\S+) \1(?: .+)?"),
            _gazetteer_labeler("given name", 1, "(?:^| )", GIVEN_NAMES, " "),
            _gazetteer_labeler("family name", 1, " ", FAMILY_NAMES, "$"),
            _gazetteer_labeler(
                "not a person", -1, "(?:^| )", NON_PERSON_WORDS, "(?: |$)"
            ),
            _context_labeler(
                "introduces",
                1,
                "author contact dear name named patient regards signed",
                5,
            ),
        ),
    ),
}

CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:"
    + "|".join(rules.proposal for rules in WEAK_SUPERVISION_RULES.values())
    + ")"
)

# Features passed to the span classifier in addition to the labeler votes.
SHAPE_FEATURES = (
    LabelingFunction("long", 1, "value", "^.{24}"),
    LabelingFunction("in parts", 1, "value", r"[^\p{L}\p{N}]"),
    LabelingFunction("assigned", 1, "before", r"[:=] ?[\x22']?\z"),
    LabelingFunction("inside a sentence", 1, "before", r"[\p{Ll},] \z"),
)
