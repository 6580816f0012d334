"""Detection of personally identifiable information (PII) and secrets in text."""

from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Emily Emma Fatima Hannah Isabel Jane Jennifer
        Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Priya Sarah Sofia Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Antonio Carlos Daniel David George Hans Henry Jacques James Javier John Joseph Juan
        Klaus Lukas Luis Michael Miguel Omar Paul Peter Pierre Richard Robert Stefan Thomas William""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
KNOWN_GIVEN_NAMES = frozenset(name for names in GIVEN_NAMES.values() for name in names)
# Honorifics that precede a surname.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora".split()
# Particles that may appear between the parts of a name.
PARTICLES = "al bin da de del della der di du la le van von".split()
# Gendered suffixes of surnames and patronymics. The suffix is preserved and only the stem is replaced.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ович овна евич евна ος ου ης η ας".split()
)

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
HEX = "[0-9A-Fa-f]"
HEXTET = HEX + "{1,4}"
# Patterns by entity type, in order of precedence. The prefix before \K is non-identifying and is preserved.
IDENTIFIER_PATTERNS = {
    "secret": r"""(?:AKIA|ASIA)\K[0-9A-Z]{16} | \bgh[oprsu]_\K[0-9A-Za-z]{36,}
        | \b(?:AIza | Bearer[ ](?!eyJ) | glpat- | sk- | [rs]k_live_ | xox[abprs]-)
          \K (?=[A-Za-z_-]{,64}+[0-9]) [0-9A-Za-z_-]{20,}+
        | (?<![\w-]) eyJ[\w-]{8,}+ \.eyJ \K [\w-]{8,}+ \.[\w-]{16,}+
        | PRIVATE[ ]KEY-----\r?\n \K [0-9A-Za-z+/=]{16,}+ (?:\r?\n [0-9A-Za-z+/=]++ (?=\r?\n|\Z))*+
        | (?i:password|passwd|secret|token|api[_-]?key) ["']?
          (?:[ ]?=[ ]?["']? | :[ ]?["'] | :[ ]?(?=[^\s0-9]{,64}+[0-9]))
          \K (?=[^\s"'0-9A-Za-z]{,64}+[0-9A-Za-z]) [^\s"']{6,}""",
    "email": r"(?<![\w.%+-]) [\w.%+-]++ @ [\w-]+ (?:\.[\w-]+)* \.\p{L}{2,}",
    "ipv6_address": rf"""(?<![\w:]) (?i:[23][0-9a-f]{{3}} | f[cd][0-9a-f]{{2}} | fe80)
        (?=(?::{HEXTET}){{7}} | (?::{HEXTET}){{,6}}::) ::? \K {HEXTET} (?:::?{HEXTET}){{1,6}} (?!:?\w)""",
    "mac_address": rf"""(?<![\w-]|\b{HEX}{{2}}:) (?=[0-9:-]{{,16}}[A-Fa-f])
        {HEX}{{2}} (?:(?::{HEX}{{2}}){{5}} | (?:-{HEX}{{2}}){{5}}) (?![:-]?\w)""",
    "iban": r"\b [A-Z]{2}[0-9]{2} (?:[ ]?[0-9A-Z]{4}) (?:[ ]?[0-9]{4}){2,6} (?:[ ]?[0-9]{1,3})? \b",
    "card": r"""(?<![0-9]\.?) (?:[0-9]{16} | (?:2[2-7]|[3-6][0-9])[0-9]{2} (?:[ -][0-9]{4}){3}
        | 3[47][0-9]{2} [ -]?[0-9]{6} [ -]?[0-9]{5}) (?![0-9])""",
    "ssn": r"(?<![0-9-]) [0-9]{3}-[0-9]{2}-[0-9]{4} (?![0-9-])",
    "ip_address": rf"(?<![0-9]\.?) {OCTET} (?:\.{OCTET}){{3}} (?!\.?[0-9])",
    "phone": r"""(?<![0-9]) (?:\+1[ .-]?)? (?:\(\K[0-9]{3}\)[ ]? | \K[0-9]{3}[.-]) [0-9]{3}[ .-][0-9]{4} (?![0-9])
        | (?<![0-9]) \+(?:[17]|[0-9]{2})[ .-]? \K [0-9] (?:[ -]?[0-9]){6,11} (?!\.?[0-9])""",
}
IDENTIFIER_RE = regex.compile(
    "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in IDENTIFIER_PATTERNS.items()),
    regex.VERBOSE,
)

GIVEN_NAME_PATTERN = "|".join(sorted(KNOWN_GIVEN_NAMES))
TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
NAME_WORD_RE = regex.compile(r"\b\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+\b")
NAME_PART_PATTERN = rf"(?:\p{{Lu}}\. ?|(?:{'|'.join(PARTICLES)}) ){{,3}}(?!{TITLE_PATTERN}\b)(?P<part>{NAME_WORD_RE.pattern})"
PERSON_RE = regex.compile(
    rf"\b(?:(?:{TITLE_PATTERN} )?(?P<given>{GIVEN_NAME_PATTERN}) (?!(?P=given)\b)|{TITLE_PATTERN} )"
    rf"{NAME_PART_PATTERN}(?: {NAME_PART_PATTERN}){{,2}}"
)
STEM_RE = regex.compile(rf"(.{{2,}}?)(?:{'|'.join(GENDERED_ENDINGS)})?")

# Matches every text that contains a mention, so a linear-time regex engine can cheaply filter out most texts.
PREFILTER_PATTERN = rf"[0-9@=]|: ?[\"']|[:-]{HEXTET}[:-]|AKIA|ASIA|gh[oprsu]_|eyJ|PRIVATE KEY|(?:{GIVEN_NAME_PATTERN}|{TITLE_PATTERN}) "


class Mention(NamedTuple):
    """An entity mention spanning code points ``[start, end)``. ``value`` is the entity's normalized form."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return all non-overlapping entity mentions, sorted by position."""
    identifiers = [
        Mention(
            *match.span(), match.lastgroup, _normalize_value(match.lastgroup, match[0])
        )
        for match in IDENTIFIER_RE.finditer(text)
    ]
    mentions = []
    for mention in sorted(
        identifiers + _find_name_mentions(text),
        key=lambda mention: (mention.start, -mention.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in ("secret", "ip_address"):
        return raw_value
    if kind in ("email", "ipv6_address"):
        return raw_value.lower()
    return "".join(filter(str.isalnum, raw_value)).upper()


def _find_name_mentions(text: str) -> list[Mention]:
    """Find person names that start with a known given name or a title, then match their parts anywhere in the text.

    Up to three parts may follow. Initials and particles are skipped, and an unknown middle name is treated as a surname.
    """
    full_names = [
        match.captures("given") + match.captures("part")
        for match in PERSON_RE.finditer(text)
    ]
    given_names = {
        part for parts in full_names for part in parts[:-1]
    } & KNOWN_GIVEN_NAMES
    stems = {
        STEM_RE.fullmatch(part)[1]
        for parts in full_names
        for part in parts
        if part not in given_names
    }
    mentions = []
    for word in NAME_WORD_RE.finditer(text) if full_names else ():
        if word[0] in given_names:
            mentions.append(Mention(*word.span(), "given_name", word[0]))
        elif (stem := STEM_RE.fullmatch(word[0])[1]) in stems:
            mentions.append(
                Mention(word.start(), word.start() + len(stem), "surname", stem)
            )
    return mentions
