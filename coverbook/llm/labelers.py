"""Find candidate PII spans and apply noisy labeling functions to them.

Each labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. The patterns use lookbehinds and
possessive quantifiers to avoid quadratic backtracking and stack overflows on long runs of letters
or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.llm.arrays import let, prefix_scan

LABELERS = (
    "format",
    "placeholder",
    "gazetteer",
    "common_word",
    "cue_before",
    "cue_after",
)
CONTEXT_CHARS = 40

# Gazetteers: words that are evidence for a specific PII kind, or against all kinds.
GIVEN_NAMES = (
    "aisha amit anna carlos daniel david elena emma fatima hans james jane jean john jose juan"
    " julia laura linda maria marie mary michael mohammed olivia paul peter pierre priya rahul"
    " robert sarah sofia thomas william"
)
MAIL_WORDS = "com edu gmail hotmail net org outlook proton yahoo"
STREET_WORDS = "avenue boulevard drive lane road street"
KEY_PREFIXES = "akia ghp glpat sk xoxb"
BANK_COUNTRIES = "at be ch de es fr gb ie it nl pt"
COMMON_WORDS = (
    "and bank city company das de der die el for in la le les los new north of on south street the"
    " this to united university"
)
# Context cues: words near a span that indicate whether it is PII.
IMPERSONAL_BEFORE = (
    "build checksum commit hash invoice isbn order release section sku version"
)
PERSONAL_AFTER = "aged born died lives said says told wrote"
IMPERSONAL_AFTER = "bytes corp gmbh inc kg km ltd units"

_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_OPEN, _CLOSE = r"(?<![\w-])", r"(?![\p{L}\w-])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. Texts that do not match ``trigger`` are skipped.

    A ``base`` kind is reported whenever it is ``well_formed``, regardless of the other votes.
    """

    name: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    gazetteer: str = ""
    trigger: str = "[0-9]"
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos_from_end: Column) -> Column:
            digit = F.substring(digits, -pos_from_end, F.lit(1)).cast("int")
            doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
            return acc + F.when(pos_from_end % 2 == 0, doubled).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
        cues="contact email mail write",
        well_formed=F.isnotnull,
        gazetteer=MAIL_WORDS,
        trigger="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login",
        well_formed=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte karte mastercard tarjeta visa",
        well_formed=_is_card_number,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="call fax mobile phone tel",
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        base=True,
    ),
    PiiKind(
        "local_phone",
        rf"{_OPEN}(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_CLOSE}",
        cues="call fax mobile phone tel",
        well_formed=lambda value: F.when(value.rlike(r"^\(|-.*-"), True),
    ),
    PiiKind(
        "national_id",
        rf"{_OPEN}\d{{3}}-\d\d-\d{{4}}{_CLOSE}",
        cues="id security ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "bank_account",
        rf"{_OPEN}[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_CLOSE}",
        cues="account compte cuenta iban konto",
        gazetteer=BANK_COUNTRIES,
    ),
    PiiKind(
        "birth_date",
        rf"{_OPEN}(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}){_CLOSE}",
        cues="birth birthday born dob geboren",
    ),
    PiiKind(
        "address",
        rf"{_OPEN}(?<!\.)\d{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        cues="address deliver lives resides",
        gazetteer=STREET_WORDS,
    ),
    PiiKind(
        "secret",
        rf"{_OPEN}(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{{20,}}+",
        cues="bearer key password secret token",
        gazetteer=KEY_PREFIXES,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[( ]at[\]) ] ?{_LABEL}++(?: ?[\[( ]dot[\]) ] ?{_LABEL}++)++",
        cues="contact email mail write",
        well_formed=lambda value: F.when(value.rlike(r"[\[(]"), True),
        gazetteer=MAIL_WORDS,
        trigger="dot",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\d].)\p{{Ll}}++(?: {_CAPITALISED}){{1,2}}{_CLOSE}",
        cues="dear dr frau herr madame monsieur mr mrs ms name patient prof signed",
        gazetteer=GIVEN_NAMES,
        trigger=r"\p{Lu}",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return an array of the candidate PII spans in the text.

    Each span has its ``kind`` as an index into ``PII_KINDS``, ``start`` and ``end`` offsets in code
    points, the ``votes`` in ``LABELERS`` order, and hashed lexical ``features``.
    """
    spans_by_trigger: dict[str, list[Column]] = {}
    for index, kind in enumerate(PII_KINDS):
        spans_by_trigger.setdefault(kind.trigger, []).append(_find_matches(text, index))
    triggered_spans = (
        F.when(text.rlike(trigger), F.concat(*spans))
        for trigger, spans in spans_by_trigger.items()
    )
    matches = F.flatten(
        F.filter(F.array(*triggered_spans), lambda spans: spans.isNotNull())
    )
    return F.transform(matches, _with_votes)


def _find_matches(text: Column, kind_index: int) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from the gaps between them."""
    pattern = PII_KINDS[kind_index].pattern

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind_index).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].substr(-CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                gaps[i + 1].substr(1, CONTEXT_CHARS).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _with_votes(match: Column) -> Column:
    return F.struct(
        *(match[name].alias(name) for name in ("kind", "start", "end")),
        _compute_votes(match).alias("votes"),
        _extract_features(match).alias("features"),
    )


def _compute_votes(match: Column) -> Column:
    def dispatch_by_kind(rule: Callable[[PiiKind], Column | None]) -> Column:
        rules = ((index, rule(kind)) for index, kind in enumerate(PII_KINDS))
        return F.coalesce(
            *(F.when(match.kind == i, expr) for i, expr in rules if expr is not None)
        )

    def vote(is_positive: Column | bool, is_negative: Column | bool) -> Column:
        return F.when(F.lit(is_positive), 1).when(F.lit(is_negative), -1).otherwise(0)

    def contains_keyword(keywords: str) -> Column | None:
        return match.value.rlike(_build_keyword_pattern(keywords)) if keywords else None

    def has_cue_before(keywords: str) -> Column:
        return match.before.rlike(
            _build_keyword_pattern(keywords) + r"(?:\P{L}++\p{L}++){0,2}\P{L}*+$"
        )

    def has_cue_after(keywords: str) -> Column:
        return match.after.rlike(r"^[ ,]*+" + _build_keyword_pattern(keywords))

    well_formed = dispatch_by_kind(
        lambda kind: kind.well_formed and kind.well_formed(match.value)
    )
    is_placeholder = match.value.rlike(
        r"(?i)^\W*+(\w)(?:\W*+\1)++$|^123.?45.?6.?789|x{4}"
    )
    return F.array(
        let(well_formed, lambda is_valid: vote(is_valid, ~is_valid)),
        vote(False, is_placeholder),
        vote(dispatch_by_kind(lambda kind: contains_keyword(kind.gazetteer)), False),
        vote(False, ~match.value.rlike("[0-9@]|dot") & contains_keyword(COMMON_WORDS)),
        vote(
            dispatch_by_kind(lambda kind: has_cue_before(kind.cues)),
            has_cue_before(IMPERSONAL_BEFORE),
        ),
        vote(has_cue_after(PERSONAL_AFTER), has_cue_after(IMPERSONAL_AFTER)),
    )


def _extract_features(match: Column) -> Column:
    """Return hashed features for the span and the words immediately before and after it."""
    word_before = F.regexp_extract(match.before, r"(\p{L}++)\P{L}*+$", 1)
    word_after = F.regexp_extract(match.after, r"\p{L}++", 0)
    parts = (match.value, word_before, word_after)
    return F.array(*(F.hash(F.lit(index), part) for index, part in enumerate(parts)))


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?<!\p{{L}})(?i:{'|'.join(keywords.split())})(?!\p{{L}})"
