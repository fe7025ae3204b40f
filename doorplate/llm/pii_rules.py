"""Rules that generate candidate PII spans, and the labelers that vote on each candidate.

Every regex is written to search in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

FOR, ABSTAIN, AGAINST = 1, 0, -1
_CONTEXT_CHARACTERS = 32


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _passes_mod_97(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _has_valid_octets(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


@dataclass(frozen=True)
class Rule:
    """Matching and labeling rules for one kind of span. All string fields except ``kind`` are regexes.

    A text is searched for ``pattern`` only if it matches the ``trigger`` prefilter. A capture group, if present,
    defines the span. Rules with a ``certain`` validator skip voting: a match is accepted if and only if it passes.
    """

    kind: str
    trigger: str
    pattern: str
    certain: Callable[[str], bool] | None = None
    # Regex labelers: positive and negative format patterns, plus checksum validation.
    strict: str | None = None
    unlike: str | None = None
    checksum: Callable[[str], bool] | None = None
    # Gazetteer labelers: positive and negative terms within the span.
    known: str | None = None
    harmless: str | None = None
    # Context labelers: positive and negative keywords immediately before the span.
    cue: str | None = None
    counter_cue: str | None = None


# Common given names and family names in English, Spanish, French and German.
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|"
    "Emma|Fatima|Francisco|George|Hans|Helen|Isabel|James|Jane|Jean|Jennifer|Jessica|John|José|Joseph|Juan|"
    "Julia|Karen|Klaus|Laura|Linda|Louis|Lucas|Luis|Manuel|Maria|María|Marie|Mary|Matthew|Michael|Michel|"
    "Mohammed|Monika|Nathalie|Olivia|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Stefan|Susan|"
    "Thomas|Ursula|William|Wolfgang"
)
_FAMILY_NAMES = (
    "Anderson|Becker|Bernard|Brown|Chen|Davies|Davis|Dubois|Durand|Evans|Fernández|Fischer|Garcia|García|"
    "González|Johnson|Jones|Khan|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Nguyen|Patel|Pérez|"
    "Rodríguez|Sánchez|Schmidt|Schneider|Singh|Smith|Taylor|Wagner|Wang|Weber|Williams|Wilson"
)
# Street suffixes, and words that indicate a location or organization name.
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Close|Court|Crescent|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
_NON_PERSON_WORDS = "Airport|Bank|Church|City|College|Company|County|Hospital|Inc|Ltd|Museum|Park|School|The|University"
# Well-known access key prefixes, and placeholder values for secrets.
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk-|sk_live_|xox[abp]-"
_PLACEHOLDERS = "(?i)changeme|dummy|placeholder|redacted|xxxx|your_"
# Context keywords that precede non-personal identifiers.
_NON_PERSONAL_ID_CUES = (
    "article|build|invoice|isbn|item|order|part|ref|serial|sku|ticket|tracking|version"
)

_NAME = r"\p{Lu}\p{Ll}++"
_CARD_GROUPS = "(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

RULES = (
    Rule(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=lambda text: True,
    ),
    Rule(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_has_valid_octets
    ),
    Rule(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9])++",
        certain=lambda text: 16 <= len(_extract_digits(text)) <= 19
        and _passes_luhn(text),
    ),
    Rule(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain=lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
    Rule(
        "spelled_email",
        r"(?i)[(\[]at[)\]]",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[(\[]at[)\]] ?[a-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[a-z0-9-]++)++",
        known=r"\b(?:com|de|edu|es|fr|gov|net|org|uk)$",
        cue="contact|e-?mail|write to",
    ),
    Rule(
        "other_card",
        "[0-9]",
        rf"(?<![\w+.-])(?:[0-9]{{13,19}}|{_CARD_GROUPS})(?!\w|[.-][0-9])",
        strict=_CARD_GROUPS,
        unlike="[0126789].*",
        checksum=_passes_luhn,
        known="^(?:3[47]|4|5[1-5])",
        cue="amex|card|carte|karte|mastercard|tarjeta|visa",
        counter_cue=_NON_PERSONAL_ID_CUES,
    ),
    Rule(
        "other_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:\+[0-9]{1,3} )?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"(?!\w|[.-][0-9])",
        strict=r"[+(].*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9].*",
        cue="call|cell|fax|mobile|phone|tel|tel[eé]fono?|t[eé]l[eé]phone",
        counter_cue=_NON_PERSONAL_ID_CUES,
    ),
    Rule(
        "national_id",
        "[0-9]",
        r"(?<![\w-])(?:[0-9]{3}-?[0-9]{2}-?[0-9]{4}|[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D])(?![\w-])",
        strict="[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z].*",
        unlike="(?:000|666|9).*|.*-00-.*|.*0000",
        cue="national insurance|nino|social security|ssn",
        counter_cue=_NON_PERSONAL_ID_CUES,
    ),
    Rule(
        "bank_account",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        checksum=_passes_mod_97,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
        cue="account|compte|cuenta|iban|konto",
        counter_cue=_NON_PERSONAL_ID_CUES,
    ),
    Rule(
        "birth_date",
        "[0-9]",
        r"\b(?:[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
        cue="birth|birthday|born|dob|geboren|nacid[ao]|n[eé]e? le",
        counter_cue="due|from|posted|published|released|since|until|updated",
    ),
    Rule(
        "street_address",
        "[0-9]",
        rf"(?<![\w.+-])[0-9]{{1,4}}[A-Za-z]?(?: {_NAME}){{2,4}}\b",
        unlike="(?:19|20)[0-9]{2} .*",
        known=rf" (?:{_STREET_TYPES})\b",
        cue="address|lives? at|living at|moved to|resides? at",
    ),
    Rule(
        "person",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}|\b(Dr|Mr|Mrs|Ms|Prof)\. ",
        rf"(?<=\b(?:Dr|Mrs?|Ms|Prof)\.? ){_NAME}(?: {_NAME})?\b|\b(?=({_NAME} {_NAME})\b)",
        unlike=r"(\w+) \1|(?:Dr|Mrs?|Ms|Prof) .*|.* (?:Dr|Mrs?|Ms|Prof)",
        known=f"^(?:{_GIVEN_NAMES}) | (?:{_FAMILY_NAMES})$",
        harmless=rf"\b(?:{_NON_PERSON_WORDS}|{_STREET_TYPES})\b",
        cue="dear|dr|frau|herr|madame|monsieur|mrs?|ms|name|named|prof|señora?|signed",
    ),
    Rule(
        "secret",
        "[0-9=:]|A[KS]IA",
        r"""(?:=|:(?!//)) ?["']?([\w!#$%&*+/@~-]{6,}+)"""
        r"|(?<![\w-])(?=[A-Za-z_-]*+[0-9]|A[KS]IA)(?![0-9-]++\b)[A-Za-z0-9_-]{20,}+",
        strict="[A-Z0-9]{20}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[^-/]{24,}",
        unlike="[0-9-]+",
        known=f"^(?:{_KEY_PREFIXES})",
        harmless=_PLACEHOLDERS,
        cue="api.?key|bearer|contraseña|mot de passe|passwd|passwor[dt]|pwd|secret|token",
        counter_cue="checksum|commit|hash|md5|sha[0-9]*",
    ),
)
CERTAIN_KINDS = tuple(rule.kind for rule in RULES if rule.certain)
LABELERS = ("strict", "unlike", "checksum", "known", "harmless", "cue", "counter_cue")
TRAITS = (
    "digits",
    "capitals",
    "small_letters",
    "long",
    "repetitive",
    "quoted",
    "assigned",
    "opens_sentence",
)


class RuleMatcher:
    """Matches and labels spans using a rule's compiled patterns."""

    def __init__(self, rule: Rule):
        def compile_pattern(pattern: str | None, template: str = "{}") -> regex.Pattern:
            return regex.compile(template.format(pattern) if pattern else "(?!)")

        context_template = (
            r"(?i)(?<!\p{{L}})(?:{})(?:\W+(?:am|at|el|is|me|no|number|on|us))*\W*$"
        )
        self.rule = rule
        self._pattern = compile_pattern(rule.pattern)
        self._strict = compile_pattern(rule.strict)
        self._unlike = compile_pattern(rule.unlike)
        self._known = compile_pattern(rule.known)
        self._harmless = compile_pattern(rule.harmless)
        self._cue = compile_pattern(rule.cue, context_template)
        self._counter_cue = compile_pattern(rule.counter_cue, context_template)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._pattern.finditer(text):
            if not self.rule.certain or self.rule.certain(match[0]):
                yield match.span(match.lastindex or 0)

    def votes(self, text: str, start: int, end: int) -> tuple[int, ...]:
        """Return each labeler's vote on a span, in ``LABELERS`` order."""
        span = text[start:end]
        context = (text, max(start - _CONTEXT_CHARACTERS, 0), start)
        return (
            FOR * bool(self._strict.fullmatch(span)),
            AGAINST * bool(self._unlike.fullmatch(span)),
            (
                (FOR if self.rule.checksum(span) else AGAINST)
                if self.rule.checksum
                else ABSTAIN
            ),
            FOR * bool(self._known.search(span)),
            AGAINST * bool(self._harmless.search(span)),
            FOR * bool(self._cue.search(*context)),
            AGAINST * bool(self._counter_cue.search(*context)),
        )


def traits(text: str, start: int, end: int) -> tuple[bool, ...]:
    """Extract a span's surface features in ``TRAITS`` order. Labelers ignore these; the classifier learns their weights."""
    span = text[start:end]
    left_context = text[max(start - 4, 0) : start]
    return (
        any(map(str.isdigit, span)),
        span != span.lower(),
        span != span.upper(),
        len(span) >= 16,
        len(set(span)) <= 3,
        left_context.endswith(("'", '"')),
        left_context.rstrip(" '\"").endswith("="),
        left_context.rstrip(" ")[-1:] in ".!?\n",
    )
