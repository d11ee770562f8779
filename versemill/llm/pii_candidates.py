"""Generate candidate PII spans and extract their format and context features. Uses no Python on executors.

Each generator finds its own leftmost, non-overlapping matches, so candidates from different generators can overlap.
The patterns use possessive quantifiers and lookbehinds to run in linear time and avoid stack overflows on long inputs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from versemill.llm.expressions import let, inclusive_scan

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_LENGTH = 32
_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(](?:dot|\.)[\])] ?| dot |\.)"
_COUNTRY_AND_AREA = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of PII. Matches of a ``strict`` pattern that pass validation are marked ``certain``."""

    kind: str
    pattern: str
    strict: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email", rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++"
    ),
    CandidateGenerator("ip", rf"(?i)(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}"),
    CandidateGenerator("ip", r"(?i)(?<![\w:])[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7}"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})",
    ),
    CandidateGenerator(
        "phone", rf"(?<![0-9]){_COUNTRY_AND_AREA}[0-9]{{3,4}}[ .-]?[0-9]{{3,4}}"
    ),
    CandidateGenerator("phone", r"(?<![0-9])(?:0[0-9](?:[ .][0-9]{2}){4}|[0-9]{9,11})"),
)
# Every candidate also matches its kind's prefilter, so texts that fail the prefilter can be skipped.
_EMAIL_PREFILTER = r"(?i)[@\[(]| at [a-z0-9-]++(?:\.[a-z0-9-]| dot )"
_NUMBER_PREFILTER = r"[0-9:]"

# Binary regex features for a candidate and its context, used alongside its generator, kind, length and digit count.
_FORMAT_CUES = (
    r"@",
    r"^\+",
    r"^0",
    r"^[3-6]",
    r"[\[(]",
    r"(?i)\bdot\b",
    r"\.",
    r"-",
    r" ",
    r"::|(?::[^:]+){7}",
    r"^(?:19|20)[0-9]{2}\b",
    r"^[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}$",
    r"(?i)\W(?:com|org|net|edu|gov|io|uk|de|fr|es)$",
)
_CUES_BEFORE = (
    r"(?i)\b(?:e-?mail|mail|write|contact|reach|correo|courriel)\b",
    r"(?i)\b(?:call|phone|tel|mobile|cell|fax|dial|telefon)\b",
    r"(?i)\b(?:card|visa|mastercard|amex|credit|debit)\b",
    r"(?i)\b(?:ip|host|server|address|client)\b",
    r"(?i)\b(?:order|invoice|isbn|serial|part|version|build|tracking|id|ref|total|score|timestamp)\b",
    r"(?:\w|[0-9][.,:/-]|[#$])\z",
)
_CUES_AFTER = (r"^(?:\w|[.,:/-][0-9])", r"(?i)^ (?:usd|eur|km|kg|bytes|people|views)\b")


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in the text, each with ``kind``, ``start``, ``end``, ``certain`` and ``features``.

    ``kind`` is an index into ``KINDS``. Offsets are zero-based code point positions, and ``end`` is exclusive.
    """

    def run_generators(prefilter: str, kind_filter: Callable[[str], bool]) -> Column:
        matches = [
            _find_matches(text, i)
            for i, generator in enumerate(GENERATORS)
            if kind_filter(generator.kind)
        ]
        return F.when(text.rlike(prefilter), F.concat(*matches)).otherwise(F.array())

    emails = run_generators(_EMAIL_PREFILTER, "email".__eq__)
    numbers = run_generators(_NUMBER_PREFILTER, "email".__ne__)
    return F.transform(F.concat(emails, numbers), _featurize_match)


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches with their context. Offsets are cumulative sums of match and gap lengths."""
    generator = GENERATORS[generator_index]

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                F.lit(generator.strict).alias("strict"),
                values[i].alias("value"),
                end.alias("end"),
                F.substring(gaps[i], -_CONTEXT_LENGTH, _CONTEXT_LENGTH).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_LENGTH).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            inclusive_scan(segment_lengths, lambda acc, x: acc + x), build_match
        )

    def locate_matches(values: Column) -> Column:
        matches = let(
            F.split(text, generator.pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _featurize_match(match: Column) -> Column:
    value = match["value"]
    digits = F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")

    def build_candidate(is_valid: Column) -> Column:
        binary_features = [
            is_valid,
            *(value.rlike(cue) for cue in _FORMAT_CUES),
            *(match["before"].rlike(cue) for cue in _CUES_BEFORE),
            *(match["after"].rlike(cue) for cue in _CUES_AFTER),
        ]
        numeric_features = F.array(
            match["generator"], match["kind"], F.length(value), F.size(digits)
        )
        return F.struct(
            match["kind"].alias("kind"),
            (match["end"] - F.length(value)).alias("start"),
            match["end"].alias("end"),
            (match["strict"] & is_valid).alias("certain"),
            F.concat(
                numeric_features, F.array(*binary_features).cast("array<int>")
            ).alias("features"),
        )

    is_valid = (
        F.when(match["kind"] == KINDS.index("ip"), _has_valid_octets(value))
        .when(
            match["kind"] == KINDS.index("card"),
            F.size(digits).between(12, 19) & _passes_luhn(digits),
        )
        .when(match["kind"] == KINDS.index("phone"), F.size(digits).between(9, 15))
        .otherwise(True)
    )
    return let(is_valid, build_candidate)


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.regexp_extract_all(address, F.lit("[0-9]+"), 0),
        lambda octet: octet.cast("double") <= 255,
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), weight_digit),
            F.lit(0),
            lambda acc, digit: acc + digit,
        )
        % 10
        == 0
    )
