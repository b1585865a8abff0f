"""Secret detection and redaction using only built-in Spark functions.

Regexes detect known secret formats. Other long tokens are scored by the log-likelihood ratio of two
character-level Markov models, one for random strings and one for ordinary identifiers. Scanning
and redaction are per-row operations, so they need no shuffle. Spans are zero-based code point
offsets with exclusive ends.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    expr,
    greatest,
    initcap,
    instr,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from earnmark.llm.frames import valid_text


@dataclass(frozen=True)
class SecretPattern:
    """Flags the capture ``group`` of each leftmost match if it is at least ``min_length`` long."""

    regex: str
    group: int = 0
    min_length: int = 1


# Known secret formats. Spans with the same start are listed in this order.
PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}"),
    "hex": SecretPattern("[0-9a-f]{32,}"),
}

# The kind assigned to spans detected by the Markov models.
RANDOM_KIND = "random"
PLACEHOLDER = "[SECRET]"

# Valid token characters, grouped by class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# Common key alphabets: hex, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Common source code words, so the model learns identifiers even when the corpus is all prose.
CODE_WORDS = """
    abstract access account adapter address application array async attribute buffer builder cache
    callback channel check class client column command config connection context controller count
    create data default delete document element entry error event exception export factory field
    file filter find format function get group handler header http index input instance item java
    json key length library list load local lock manager map max message method model module name
    network node number object offset option output package parameter parse path process project
    property provider proxy query queue read record request resource response result schema server
    service session set size source state stream string style switch system table task test thread
    time type update user utils value version view widget window worker write
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, in bits.

    A token is a secret if it has at least ``min_length`` characters and its bigram scores sum to
    at least ``min_bits``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_bits: float = 12.0

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token, in bits."""
        log_ratios = lit(np.array(self.log_ratios))
        return aggregate(
            _bigram_ids(token), lit(0.0), lambda acc, bigram: acc + log_ratios[bigram]
        )


def generate_training_samples(
    docs: DataFrame, max_rows: int = 2_000, samples_per_row: int = 8
) -> DataFrame:
    """Generate training samples, each with a string ``value`` and an ``is_random`` label.

    Identifiers in common naming styles are built from ``CODE_WORDS`` and from the words of up to
    ``max_rows`` documents (``samples_per_row`` each). Keys are sampled from ``KEY_ALPHABETS``.
    """
    seeded = docs.select(xxhash64("text").alias("seed"), valid_text().alias("text"))
    max_seed = (
        seeded.select("seed")
        .orderBy("seed")
        .limit(max_rows)
        .agg(F.max("seed"))
        .first()[0]
    )
    words = regexp_extract_all("text", lit("[a-z]{2,24}"), 0).alias("words")
    doc_words = seeded.filter(col("seed") <= max_seed).select("seed", words).distinct()
    seeds = docs.sparkSession.range(0, max_rows, numPartitions=4).toDF("seed")
    code_words = seeds.select(
        "seed", split(lit(" ".join(CODE_WORDS)), " ").alias("words")
    )
    sample_seeds = expr(
        f"explode(transform(sequence(1, {samples_per_row}), n -> xxhash64(seed, n))) AS seed"
    )
    negatives = (
        doc_words.unionByName(code_words)
        .select(sample_seeds, "words")
        .filter("size(words) > 0")
    )
    negatives = negatives.select(
        _random_identifier().alias("value"), lit(False).alias("is_random")
    )
    return negatives.union(seeds.select(sample_seeds).select(_random_key(), lit(True)))


def train_model(samples: DataFrame, smoothing: float = 20.0) -> SecretModel:
    """Fit a model on the bigrams of ``samples``, collecting at most two count tables to the driver.

    Samples with a null are skipped, as are characters outside the alphabet.
    """
    value = regexp_replace("value", f"[^{ALPHABET}]", "").alias("value")
    labelled = samples.filter("is_random IS NOT NULL").select("is_random", value)
    # Filtering on the value would make Spark duplicate the expression that computes it.
    transitions = when(F.length("value") > 1, _bigram_ids(col("value")))
    bigrams = labelled.select("is_random", explode(transitions).alias("pair"))
    counts = {False: Counter(), True: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][
            ALPHABET[bigram // len(ALPHABET)], ALPHABET[bigram % len(ALPHABET)]
        ] = count
    probabilities = zip(
        _estimate_transition_probabilities(counts[True], smoothing),
        _estimate_transition_probabilities(counts[False], smoothing),
    )
    return SecretModel(
        tuple(
            math.log2(p_random / p_ordinary) for p_random, p_ordinary in probabilities
        )
    )


def secret_spans(
    text: Column, model: SecretModel, whole_matches: bool = False
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each secret, ordered by start and then kind.

    Spans of different kinds may overlap. The model never flags a purely numeric token. An
    assignment's span covers its value, or with ``whole_matches`` its name through its value.
    """
    token_pattern = SecretPattern(
        f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{model.min_length},}}+"
    )

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.evidence(token) >= model.min_bits)

    def find_spans(text: Column) -> Column:
        pattern_spans = [
            _match_spans(text, pattern, rank, whole=whole_matches)
            for rank, pattern in enumerate(PATTERNS.values())
        ]
        return sort_array(
            concat(
                *pattern_spans,
                _match_spans(text, token_pattern, len(pattern_spans), is_random),
            )
        )

    kinds = lit([*PATTERNS, RANDOM_KIND])
    return transform(
        _let(coalesce(text, lit("")), find_spans),
        lambda span: _named_struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )


def find_secrets(
    docs: DataFrame, model: SecretModel | None = None, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, including rows with null or duplicate ids.

    If no model is given, one is trained on ``generate_training_samples(docs)``.
    """
    model = model or train_model(generate_training_samples(docs))
    return docs.select(
        "doc_id", secret_spans(col("text"), model, whole_matches).alias("spans")
    )


def redact_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Replace each run of secret characters with one placeholder, keeping all rows and columns.

    Null texts and texts without secrets are left unchanged.
    """
    model = model or train_model(generate_training_samples(docs))
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(F.size(spans) == 0, text).otherwise(_replaced(text, spans))

    return docs.withColumn("text", _let(secret_spans(text, model), redact))


def _match_spans(
    text: Column,
    pattern: SecretPattern,
    rank: int,
    predicate: Callable[[Column], Column] | None = None,
    whole: bool = False,
) -> Column:
    """Return the spans of values that pass ``predicate``, or of their full matches if ``whole``.

    Spark doesn't return match offsets, so they come from a prefix sum of match and gap lengths.
    """
    predicate = predicate or (lambda value: F.length(value) >= pattern.min_length)

    def compute_spans(values: Column, accepted: Column) -> Column:
        matches = (
            regexp_extract_all(text, lit(pattern.regex), 0) if pattern.group else values
        )
        gaps = F.slice(split(text, pattern.regex), 1, F.size(values))
        deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        sizes = zip_with(
            accepted,
            matches if whole else values,
            lambda is_accepted, span_text: when(is_accepted, F.length(span_text)),
        )
        spans = zip_with(
            sizes,
            _prefix_scan(deltas, lambda a, b: a + b),
            lambda size, end: when(
                size.isNotNull(),
                _named_struct(start=end - size, rank=lit(rank), end=end),
            ),
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def compute_spans_if_any(values: Column, accepted: Column) -> Column:
        has_match = array_contains(accepted, True)
        return when(has_match, compute_spans(values, accepted)).otherwise(array())

    return _let(
        regexp_extract_all(text, lit(pattern.regex), pattern.group),
        lambda values: _let(
            transform(values, predicate), partial(compute_spans_if_any, values)
        ),
    )


def _replaced(text: Column, spans: Column) -> Column:
    """Replace the sorted spans by joining the text between them with placeholders."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # Slicing UTF-32 is O(slice length). The byte order mark preserves a leading U+FEFF.
        part = substring(encoded, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

    def extract_gap(encoded: Column, prev_end: Column, start: Column) -> Column:
        gap = slice_utf32(
            encoded, greatest(prev_end, lit(0)), coalesce(start, F.length(text))
        )
        return when(start.isNull() | (start > prev_end), gap)

    prev_ends = concat(lit([-1]), _prefix_scan(spans["end"], greatest))
    gaps = _let(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda encoded: zip_with(
            prev_ends, spans["start"], lambda a, b: extract_gap(encoded, a, b)
        ),
    )
    return array_join(gaps, PLACEHOLDER)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), ceil(log2(F.size(values))))
        return aggregate(steps, values, scan_step)

    return _let(values.cast("array<int>"), scan)


def _bigram_ids(token: Column) -> Column:
    """Return the id of each character bigram. The token must have at least two characters."""
    codes = transform(split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1)
    return _let(
        codes,
        lambda codes: transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: codes[i] * len(ALPHABET) + code,
        ),
    )


def _estimate_transition_probabilities(
    counts: Counter, smoothing: float
) -> list[float]:
    """Estimate P(second | first) for each bigram, smoothed with a character-class prior."""
    class_of = {char: chars for chars in CHARACTER_CLASSES for char in chars}
    class_counts = Counter(
        {(a, b): 1 for a in CHARACTER_CLASSES for b in CHARACTER_CLASSES}
    )
    for (first, second), count in counts.items():
        class_counts[class_of[first], class_of[second]] += count
    probabilities = []
    for first in ALPHABET:
        total = sum(counts[first, second] for second in ALPHABET)
        class_total = sum(
            class_counts[class_of[first], next_class]
            for next_class in CHARACTER_CLASSES
        )
        for second in ALPHABET:
            prior = (
                class_counts[class_of[first], class_of[second]]
                / class_total
                / len(class_of[second])
            )
            probabilities.append(
                (counts[first, second] + smoothing * prior) / (total + smoothing)
            )
    return probabilities


def _random_identifier() -> Column:
    """Build an identifier or path from three ``words`` and optional numbers, chosen by ``seed``."""

    def apply_naming_style(tokens: Column) -> Column:
        *parts, number = (tokens[i] for i in range(4))
        capitalized = [initcap(part) for part in parts]
        styles = [
            *(concat_ws(separator, tokens) for separator in ("", "_", "-", "/")),
            concat_ws("", parts[0], *capitalized[1:], number),
            concat_ws("", *capitalized, number),
            upper(concat_ws("_", tokens)),
            upper(concat(*parts)),
        ]
        return array(*styles)[_random_int(5, len(styles))]

    words = [_random_choice(col("words"), i) for i in range(3)]
    words[1] = concat_ws(
        "", words[1], when(_random_int(6, 8) == 0, _random_int(7, 100).cast("string"))
    )
    number = when(_random_int(3, 5) == 0, _random_int(4, 2100).cast("string"))
    return _let(array(*words, number), apply_naming_style)


def _random_key(length: int = 24) -> Column:
    def build_key(alphabet: Column) -> Column:
        positions = sequence(lit(1), lit(length))
        return array_join(
            transform(positions, lambda i: _random_choice(alphabet, i)), ""
        )

    return _let(split(_random_choice(lit(list(KEY_ALPHABETS)), 0), ""), build_key)


def _random_int(salt: Column | int, upper_bound: Column | int) -> Column:
    return pmod(xxhash64("seed", lit(salt)), lit(upper_bound)).cast("int")


def _random_choice(choices: Column, salt: Column | int) -> Column:
    return choices[_random_int(salt, F.size(choices))]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
