"""PII candidate patterns and the weak-supervision labeling functions that vote on each candidate."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII candidate span.

    Args:
        pattern: Regex that finds leftmost, non-overlapping candidates. Possessive quantifiers and lookbehinds keep
            matching linear and avoid stack overflows on arbitrarily long runs of matching characters.
        needs: Cheap prefilter regex. A text that does not match it has no candidates.
        check: SQL expression that validates the candidate's ``span.value``, or is NULL if validity is unknown.
    """

    pattern: str
    needs: str
    check: str = "NULL"


# Gazetteers: common given names, email providers, role-based mailboxes, and prefixes of card numbers, phone numbers,
# access keys and non-routable IP addresses.
GIVEN_NAMES = """Abdullah Ahmed Aisha Alejandro Alexander Alice Amanda Andrea Andreas Andrew Angela Anthony Antonio
Ashley Barbara Benjamin Brian Brigitte Camille Carlos Carmen Caroline Catherine Charles Charlotte Christian Christine
Christopher Claire Claudia Cristina Daniel David Deborah Diego Dmitri Donald Edward Elizabeth Emily Fatima Fernando
Francesca Francisco François Gabriel George Giovanni Giuseppe Hannah Hans Hassan Hiroshi Ibrahim Isabel Isabelle Jacob
Jacques James Jane Jason Javier Jeffrey Jennifer Jessica John Jonathan Jorge José Joseph Joshua Juan Julia Jürgen Karen
Katharina Kenneth Kevin Kimberly Klaus Laura Linda Lucía Lukas Manuel Margaret Maria Marie Mary Matthew Mehmet Melissa
Michael Michelle Miguel Mohammed Monika Nancy Natalia Nathalie Nicholas Nicolas Nicole Olivia Pablo Patricia Patrick
Paul Pedro Peter Philippe Pierre Priya Rachel Rafael Rahul Rebecca Richard Robert Sabine Samuel Sandra Sarah Sergei
Sophie Stefan Stephanie Stephen Steven Susan Sylvie Thomas Timothy Ursula Victoria William Wolfgang Yusuf""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex".split()
ROLE_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
DIALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ sk_ xoxb".split()
NON_ROUTABLE_NETWORKS = r"0\. 10\. 127\. 169\.254\. 192\.168\. 255\.".split()

# Keywords that indicate each PII kind when they appear just before a span, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": "contact e-?mail mailto write",
    "ip": "address client host ip logged",
    "card": "card mastercard payment visa",
    "phone": "call fax mobile phone tel",
    "local_phone": "call fax mobile phone tel",
    "national_id": "security ssn taxpayer",
    "secret": "api_?key bearer key passwd password pwd secret token",
    "name": "dear name patient regards signed sincerely",
}
NEGATIVE_KEYWORDS = (
    "build checksum commit invoice isbn md5 order serial sha1 sha256 version".split()
)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


DIGITS_SQL = "regexp_replace(span.value, '[^0-9]', '')"

# Luhn checksum: sum the digits from the right, replacing every second digit with the digit sum of its double.
LUHN_SUM_SQL = f"""aggregate(
    transform(split(reverse({DIGITS_SQL}), ''), (digit, place) ->
        if(place % 2 = 0, try_cast(digit AS int), get(array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), try_cast(digit AS int)))),
    0, (total, digit) -> total + digit)"""

# Well-formed candidates of these kinds are always treated as PII, regardless of the labeler votes.
BASE_KINDS = {
    "email": PiiKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    "ip": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "[0-9]",
        r"span.value RLIKE r'^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$'",
    ),
    "card": PiiKind(
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        f"if(length({DIGITS_SQL}) BETWEEN 16 AND 19, {LUHN_SUM_SQL} % 10 = 0, false)",
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", f"length({DIGITS_SQL}) BETWEEN 8 AND 15"
    ),
}

# Match two capitalised words, unless the first merely precedes a name, as in 'Dear Ada Quill' and 'Ask Mary Quill'.
CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
NAME_PREFIX_PATTERN = rf"{_regex_alternation(CONTEXT_KEYWORDS['name'].title().split())} |(?!{_regex_alternation(GIVEN_NAMES)} )\S++ (?={_regex_alternation(GIVEN_NAMES)} )"
UNTITLED_NAME_PATTERN = rf"(?={CAPITALISED_WORD} \p{{Lu}})(?!(?:{NAME_PREFIX_PATTERN}){CAPITALISED_WORD} {CAPITALISED_WORD}){CAPITALISED_WORD} {CAPITALISED_WORD}"

EXTENDED_KINDS = {
    "local_phone": PiiKind(
        r"(?<![0-9A-Za-z+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        "[0-9]",
        r"nullif(span.value RLIKE r'^\([2-9]', false)",
    ),
    "national_id": PiiKind(
        r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]",
        "nullif(span.value NOT RLIKE '^(000|666|9)|-00-|0000$', true)",
    ),
    "secret": PiiKind(
        r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+",
        "[0-9]",
        "nullif(span.value RLIKE '^(?:[A-Z0-9]{20}|[a-z]{2,4}_[A-Za-z0-9_]{20,})$', false)",
    ),
    "name": PiiKind(
        rf"(?<!\p{{L}})(?:(?:Mrs?|Ms|Dr|Prof)\.? {CAPITALISED_WORD}(?: {CAPITALISED_WORD})?|{UNTITLED_NAME_PATTERN})",
        r"\p{Lu}(?:\p{Ll}++|(?<=[MDP])(?:rs?|s|rof)\.) \p{Lu}",
        r"nullif(span.value RLIKE r'^(?:Mrs?|Ms|Dr|Prof)\.? ', false)",
    ),
}

KINDS = BASE_KINDS | EXTENDED_KINDS


def _preceded_by(words: list[str]) -> str:
    return rf"span.before RLIKE r'(?i)(?<!\p{{L}}){_regex_alternation(words)}(?:\W+(?:at|is|me|no|number|on|to|us)){{0,2}}\W*$'"


def _case_by_kind(conditions: dict[str, str]) -> str:
    return f"CASE span.kind {' '.join(f'WHEN {kind!r} THEN {sql}' for kind, sql in conditions.items())} END"


WELL_FORMED_SQL = _case_by_kind({name: kind.check for name, kind in KINDS.items()})

_KNOWN_VALUE_CONDITIONS = {
    "email": f"span.value RLIKE r'(?i)@{_regex_alternation(MAIL_PROVIDERS)}[0-9]*[.]'",
    "card": f"length(span.value) BETWEEN 15 AND 23 AND span.value RLIKE r'^{_regex_alternation(CARD_ISSUER_PREFIXES)}'",
    "phone": rf"span.value RLIKE r'^\+{_regex_alternation(DIALLING_CODES)}[ (.-]'",
    "secret": f"span.value RLIKE r'^{_regex_alternation(KEY_PREFIXES)}'",
    "name": f"span.value RLIKE r'(?:^| ){_regex_alternation(GIVEN_NAMES)} '",
}
_NON_PII_CONDITIONS = {
    "email": f"span.value RLIKE r'(?i)^{_regex_alternation(ROLE_MAILBOXES)}@'",
    "ip": f"span.value RLIKE r'^{_regex_alternation(NON_ROUTABLE_NETWORKS)}'",
    "secret": "span.value RLIKE r'(?i)example|xxxx|0000000'",
}

# Labeling functions: SQL expressions over ``well_formed`` and a ``span`` with ``kind``, ``value`` and the preceding
# text in ``before``. Each votes 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = {
    "regex_form": "CASE well_formed WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END",
    # Most numbers in this format are plausible IDs, so this weak signal must be weighted separately from strict checks.
    "regex_layout": "int(span.kind = 'national_id' AND well_formed IS NULL)",
    "gazetteer_listed": f"if({_case_by_kind(_KNOWN_VALUE_CONDITIONS)}, 1, 0)",
    "gazetteer_impersonal": f"if({_case_by_kind(_NON_PII_CONDITIONS)}, -1, 0)",
    "context_cue": f"if({_case_by_kind({kind: _preceded_by(keywords.split()) for kind, keywords in CONTEXT_KEYWORDS.items()})}, 1, 0)",
    "context_distractor": f"if({_preceded_by(NEGATIVE_KEYWORDS)}, -1, 0)",
}

# Features the final classifier uses alongside the votes, so it can classify spans where the labelers tie or abstain.
SPAN_FEATURES = {
    **{f"is_{kind}": f"int(span.kind = '{kind}')" for kind in KINDS},
    "short": "int(length(span.value) < 7)",
    "long": "int(length(span.value) >= 32)",
    "assigned": r"""int(span.before RLIKE r'[=:]\s*"?$')""",
}
