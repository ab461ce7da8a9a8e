"""Find candidate PII spans and extract their format and context features.

Everything here is a row-level column expression, so it needs no shuffle and no Python worker.
Patterns use possessive quantifiers and lookbehinds where these do not change the matches: the plain
forms take quadratic time on long words and overflow the regex engine's stack on long numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret")

CONTEXT_CHARACTERS = 24

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write to|reach|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|host|address|client|server|adresse|dirección",
    "card": "card|visa|mastercard|amex|pay|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|handy|tél|téléphone|teléfono|móvil",
    "national_id": "ssn|social security|tax id|national id",
    "secret": "password|passwd|pwd|secret|token|key|bearer|passwort|mot de passe|contraseña",
}
# Keywords that typically precede non-PII numbers and codes.
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|serial|isbn|sku|part|tracking|ref|version|build|commit|sha[0-9]*|md5|checksum|"
    "uuid|total|pages|date|timestamp"
)
# Access key prefixes of some widely used services.
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-"

_AT = r"(?:@| @ | ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"


@dataclass(frozen=True)
class PatternRecognizer:
    """Regex for candidate spans of one kind, run only if the cheaper ``hint`` prefilter matches.

    A match that passes the ``proof`` validator is a *base* span, which is treated as PII regardless
    of the model score.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_sum(value: Column) -> Column:
    """Compute the Luhn sum of a value's digits, a multiple of ten for valid card numbers."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - F.when(weighted > 9, 9).otherwise(0)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def _is_card_number(value: Column) -> Column:
    has_card_length = F.length(_extract_digits(value)).between(13, 19)
    return F.when(has_card_length, luhn_sum(value) % 10 == 0).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    def is_valid_octet(part: Column) -> Column:
        return F.coalesce(part.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(value, "[^0-9]+"), is_valid_octet)


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    PatternRecognizer(
        "ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    PatternRecognizer("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    PatternRecognizer(
        "phone",
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    PatternRecognizer(
        "email",
        r"@|[\[(]at[\])]| at ",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]{{1,64}}+{_AT}"
        rf"[\p{{L}}0-9-]{{1,63}}+(?:{_DOT}[\p{{L}}0-9-]{{1,63}}+){{1,6}}+",
    ),
    PatternRecognizer(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    PatternRecognizer(
        "ip", r"\[\.\]", r"(?<![0-9])[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}(?![0-9])"
    ),
    PatternRecognizer(
        "card",
        "[0-9]{4}",
        r"(?<![0-9])[2-6][0-9]{3}([ .-]?)(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4})(?![0-9])",
    ),
    PatternRecognizer(
        "phone", "[0-9]{2}", r"(?<![\w+])\(?[0-9][0-9 ()./-]{5,20}[0-9](?!\w)"
    ),
    PatternRecognizer(
        "national_id",
        "[0-9]{3}",
        r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
    ),
    PatternRecognizer(
        "secret",
        f"[0-9]|{KEY_PREFIXES}",
        rf"(?<![\w+-])(?=[\w+-]{{16}})(?=[\w+-]*[0-9]|{KEY_PREFIXES})[\w+-]++",
    ),
    PatternRecognizer(
        "secret", "[=:]", r"""(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"',;]{6,}+"""
    ),
)

# Every recognizer requires one of these, so texts without any are skipped after a single scan.
_PREFILTER_PATTERN = rf"[0-9@=:\[(]| at |{KEY_PREFIXES}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: F.when(i < stride, x).otherwise(merge(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(exponents, array.cast("array<int>"), scan_step)

    return let(values, scan)


def find_candidate_spans(text: Column) -> Column:
    """Return all recognizer matches as ``kind``, ``start``, ``end``, ``base`` and ``features``.

    ``kind`` is an index into ``KINDS``. Offsets are zero-based code points; ``end`` is exclusive.
    """
    candidates = F.concat(
        *(_find_matches(text, index) for index in range(len(RECOGNIZERS)))
    )
    return F.transform(
        _apply_prefilter(text, _PREFILTER_PATTERN, candidates), _with_features
    )


def _apply_prefilter(text: Column, pattern: str, spans: Column) -> Column:
    return F.when(text.rlike(pattern), spans).otherwise(F.array())


def _find_matches(text: Column, recognizer_index: int) -> Column:
    """Find leftmost non-overlapping matches. Offsets are prefix sums of gap and match lengths."""
    recognizer = RECOGNIZERS[recognizer_index]

    def build_spans(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                F.lit(KINDS.index(recognizer.kind)).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                (
                    recognizer.proof(values[i]) if recognizer.proof else F.lit(False)
                ).alias("base"),
                F.lit(recognizer_index).alias("generator"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return _apply_prefilter(text, recognizer.hint, let(matches, build_spans_if_matched))


def _with_features(match: Column) -> Column:
    value = match["value"]
    left_context = match["before"]

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def has_context_keyword(keywords: str) -> Column:
        return left_context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        match["kind"],
        match["generator"],
        F.length(value),
        count_matches("[0-9]"),
        count_matches("[A-Z]"),
        count_matches("[a-z]"),
        count_matches("[0-9]+"),
        count_matches(":"),
        count_matches(" "),
        count_matches(r"\."),
        count_matches("-"),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*", 0)),
        _is_card_number(value),
        _has_valid_octets(value),
        value.rlike(r"^[(0]"),
        value.rlike(r"[@\[(]|::"),
        value.rlike("^[0-9A-Fa-f-]++$"),
        value.rlike(f"^(?:{KEY_PREFIXES})"),
        value.rlike(r"\P{L}(?:com|org|net|edu|gov|[a-z]{2})$"),
    ]
    context_features = [
        F.array(*(has_context_keyword(CONTEXT_KEYWORDS[kind]) for kind in KINDS))[
            match["kind"]
        ],
        has_context_keyword(NEGATIVE_CONTEXT_KEYWORDS),
        left_context.rlike("""[=:] ?["']?$"""),
        left_context.rlike(r"[\w/.+-]$"),
        match["after"].rlike(r"^(?:[\w/-]|[.,][0-9]| ?[%€$])"),
    ]
    features = [
        F.least(feature.cast("int"), F.lit(64))
        for feature in format_features + context_features
    ]
    span_fields = [match[name].alias(name) for name in ("kind", "start", "end", "base")]
    return F.struct(*span_fields, F.array(*features).alias("features"))
