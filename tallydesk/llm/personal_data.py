"""PII detection and redaction using only built-in column functions, with no Python on executors and no shuffle.

A regex finds candidate spans, a validator confirms them, and nearby context words raise or lower their score.
Everything here is a column expression, so rows (including duplicates) and other columns are unaffected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tallydesk.llm.expressions import bind, prefix_scan

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.15
_NEGATIVE_CONTEXT_WORDS = "build|invoice|isbn|order|release|serial|sku|tracking|version"
_CARD_CONTEXT_WORDS = "amex|card|credit|debit|mastercard|visa"
_PHONE_CONTEXT_WORDS = "call|fax|mobile|phone|tel"
_SPANS_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    The leftmost, non-overlapping matches of `pattern` that pass `valid` get the base `score`. `context` lists the
    words that boost it. `cue` is a cheap prefilter regex that occurs in every match and lets most texts skip the full
    search. Spans from a `fallback` recognizer are kept only if no other span contains them.
    """

    kind: str
    cue: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = isnotnull
    fallback: bool = False


def passes_luhn(number: Column) -> Column:
    """Return whether the number ends in a valid Luhn check digit."""
    doubled = transform(
        reverse(_digit_values(number)), lambda digit, i: digit * (1 + i % 2)
    )
    return (
        aggregate(doubled, lit(0), lambda acc, x: acc + x - (x > 9).cast("int") * 9)
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN is 1 mod 97 after moving its first four characters to the end and mapping A-Z to 10-35."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return remainder == 1


def _digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def _digit_values(text: Column) -> Column:
    return split(_digits(text), "").cast("array<int>")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return length(_digits(match)).between(14, 19) & passes_luhn(match)


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    return length(replace(match, lit(" "))).between(15, 34) & passes_mod_97(match)


def _is_routing_number(match: Column) -> Column:
    weighted = transform(
        _digit_values(match), lambda digit, i: digit * lit([3, 7, 1])[i % 3]
    )
    return aggregate(weighted, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[A-Za-z]") & match.rlike("[0-9]")


# Possessive quantifiers and lookbehinds don't affect matches. They keep matching linear and stack-safe on long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        cue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context="contact|e-?mail|mailto|write",
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        "address|client|host|ip|server",
        _is_ip,
    ),
    Recognizer(
        "card", "[0-9]", "[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, _is_card
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        _is_phone,
    ),
    Recognizer(
        "iban",
        cue="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        score=0.8,
        context="account|bank|iban|transfer",
        valid=_is_iban,
    ),
    Recognizer("access_key", "AKIA", r"\bAKIA[A-Z0-9]{16}\b", 0.8, "access|key"),
    # These formats are too common to report without a supporting context word.
    Recognizer(
        "ssn",
        "[0-9]",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.3,
        "social security|ssn",
        _is_issued_ssn,
    ),
    Recognizer(
        "routing_number",
        "[0-9]",
        r"\b[0-9]{9}\b",
        0.3,
        "aba|routing",
        _is_routing_number,
    ),
    Recognizer(
        "local_phone",
        cue="[0-9]",
        pattern=r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        cue="[0-9]",
        pattern="(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        score=0.3,
        context="apikey|bearer|key|password|secret|token",
        valid=_mixes_letters_and_digits,
    ),
    # The patterns above merge a card or phone with an adjacent number, such as an expiry date, so validation fails.
    Recognizer(
        "embedded_card",
        cue="[0-9]",
        pattern="(?<![0-9])[0-9]{4}(?:[0-9]{10,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])",
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
        valid=passes_luhn,
        fallback=True,
    ),
    Recognizer(
        "embedded_phone",
        cue="[0-9]",
        pattern=r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?![0-9])",
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_personal_data(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all spans in `text` scoring at least `min_score`, as (start, priority, end, kind, score) structs.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans of different kinds may overlap; they are
    sorted by start, then by `priority`, the index of their recognizer. A match that fails validation is dropped
    entirely. Null or empty text has no spans.
    """
    by_cue: dict[str, list[Column]] = {}
    for priority, recognizer in enumerate(recognizers):
        by_cue.setdefault(recognizer.cue, []).append(
            _match_spans(text, recognizer, priority)
        )
    matched = [
        when(text.rlike(cue), concat(*spans)).otherwise(_empty_spans())
        for cue, spans in by_cue.items()
    ]
    accepted = sort_array(
        F.filter(
            concat(_empty_spans(), *matched), lambda span: span["score"] >= min_score
        )
    )
    fallbacks = [
        priority
        for priority, recognizer in enumerate(recognizers)
        if recognizer.fallback
    ]
    return bind(accepted, lambda spans: _drop_contained_spans(spans, fallbacks))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder for its kind, such as "<EMAIL>". Null text stays null.

    `spans` must be sorted. Overlapping spans are merged and take the kind of the first.
    """

    def replace_spans(
        bound_spans: Column, characters: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(start < end, array_join(sliced, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(bound_spans, build_segment), ""), tail)

    def mask_text(bound_spans: Column) -> Column:
        parts = struct(
            split(text, "").alias("characters"),
            prefix_scan(bound_spans["end"], greatest).alias("masked_to"),
        )
        return bind(
            parts,
            lambda bound: replace_spans(
                bound_spans, bound["characters"], bound["masked_to"]
            ),
        )

    return bind(
        spans,
        lambda bound_spans: when(
            size(bound_spans) > 0, mask_text(bound_spans)
        ).otherwise(text),
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)


def _drop_contained_spans(spans: Column, priorities: Sequence[int]) -> Column:
    """Drop spans with the given priorities that are contained in an earlier span. `spans` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (i == 0)
                | ~span["priority"].isin(priorities)
                | (span["end"] > get(max_ends, i - 1))
            )

        return F.filter(spans, should_keep)

    return when(
        size(spans) > 1, bind(prefix_scan(spans["end"], greatest), filter_spans)
    ).otherwise(spans)


def _match_spans(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return a span for each match, with a null score if it is invalid. The result is empty if none is valid.

    No built-in function returns the offsets of all matches, so they are computed as a cumulative sum of match and gap
    lengths. The gaps also serve as context, so the context window ends at the next match of the same kind.
    """

    def score_match(before: Column, after: Column) -> Column:
        window_size = lit(_CONTEXT_CHARACTERS)
        context = concat_ws(" ", right(before, window_size), left(after, window_size))
        has_positive, has_negative = (
            context.rlike(f"(?i)(?<![a-z])(?:{words})(?![a-z])").cast("int")
            for words in (recognizer.context, _NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(
            least(
                recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative,
                lit(1.0),
            ),
            2,
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                (end - matches[i]["length"]).alias("start"),
                lit(priority).alias("priority"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(matches[i]["valid"], score_match(gaps[i], gaps[i + 1])).alias(
                    "score"
                ),
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + match["length"]
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span
        )

    def locate_if_any_valid(matches: Column) -> Column:
        spans = bind(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(array_contains(matches["valid"], True), spans).otherwise(
            _empty_spans()
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    validated = transform(
        candidates,
        lambda match: struct(
            length(match).alias("length"), recognizer.valid(match).alias("valid")
        ),
    )
    return bind(validated, locate_if_any_valid)
