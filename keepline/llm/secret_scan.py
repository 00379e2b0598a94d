"""Detect secrets in text with regex patterns and randomness tests, using only DataFrame functions.

Keys resemble uniformly random strings in some encoding; words, paths and identifiers do not. Each long token
is matched to the smallest encoding alphabet that covers its characters, then tested for randomness with:

- chi-squared uniformity tests over symbols and over character classes (uppercase, lowercase, other);
- a runs test above and below the alphabet midpoint;
- a serial correlation test on adjacent symbols.

The statistics are combined into a z-score that is approximately standard normal for random tokens. For benign
tokens it grows with the square root of the length, so passing is weak evidence for a short token and strong
evidence for a long one. This yields each token's posterior probability of being benign (a local false discovery
rate). Within a document, tokens are reported in ascending order of that probability while the running mean
stays within the target false discovery rate (Sun and Cai, 2007).

Detection is row-local: it needs no shuffle, and each document's result is independent of the others.
"""

import re
from collections.abc import Callable
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    log,
    named_struct,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from keepline.llm.frames import let, text_or_empty
from keepline.operators.layout import repartition_small_input

FALSE_DISCOVERY_RATE = 0.1

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

# Alphabets ordered from smallest to largest: hex, base32, base36, base62, base64 and URL-safe base64.
ENCODING_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    "234567" + ascii_uppercase,
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_uppercase + ascii_lowercase,
    digits + ascii_uppercase + ascii_lowercase + "+/",
    digits + ascii_uppercase + ascii_lowercase + "-_",
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_RUN_PATTERN = "[0-9a-f]{24,}"
_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_EXCLUDED_TOKEN_PATTERN = (
    f"^(?:[A-Za-z][a-z]*|[A-Z]*|{_ACCESS_KEY_PATTERN}|{_HEX_RUN_PATTERN})$"
)

# Correlation of the runs and serial statistics for random tokens, used to avoid double-counting shared variance.
_RUNS_SERIAL_CORRELATION = -0.75
# Mean and between-token standard deviation of a benign token's z-score, per square root of token length.
_BENIGN_DEVIATION = 0.8
_BENIGN_SPREAD = 0.12


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return `doc_id` and the detected secret `spans` for each row.

    `spans` is an array of (`kind`, `start`, `end`) structs, with offsets in code points and `end` exclusive.

    `assign` is a password, secret, token or API key assignment with a value of six or more characters; the span
    includes the name. `access` is a cloud access key, `hex` is a run of 24 or more hex digits, and `random` is any
    other token of 20 or more characters that passes the randomness tests. Spans of the same kind do not overlap.
    Spans are sorted by start, then by kind in the order above. Tokens with equal posteriors are selected left to right.

    Null or empty text yields no spans. Duplicate rows are scanned independently, and other columns are ignored.
    """
    text = col("text")
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_VALUE_LENGTH,
    )
    random_tokens = _select_discoveries(
        _find_matches(text, _TOKEN_PATTERN), false_discovery_rate
    )
    matches_by_kind = (
        assignments,
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_RUN_PATTERN),
        random_tokens,
    )
    sorted_spans = sort_array(
        concat(
            *(
                _to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            )
        )
    )
    spans = transform(
        sorted_spans,
        lambda span: _named_struct(
            kind=lit(list(KINDS))[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return repartition_small_input(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).select("doc_id", spans.alias("spans"))


def randomness_tests(token: Column) -> Column:
    """Return randomness test statistics for a token of two or more characters, or null if no alphabet covers it.

    `uniformity`, `runs` and `serial` are approximately standard normal for random tokens. `classes` is a
    chi-squared statistic with `class_freedom` degrees of freedom.
    """
    candidate_alphabets = (
        when(token.rlike(f"^[{re.escape(symbols)}]+$"), symbols)
        for symbols in ENCODING_ALPHABETS
    )

    def compute_for_alphabet(alphabet: Column) -> Column:
        codes = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - 1
        )
        return when(
            alphabet.isNotNull(),
            let(
                codes,
                lambda bound_codes: _compute_test_statistics(
                    token, alphabet, bound_codes
                ),
            ),
        )

    return let(coalesce(*candidate_alphabets), compute_for_alphabet)


def _compute_test_statistics(token: Column, alphabet: Column, codes: Column) -> Column:
    alphabet_size = F.length(alphabet).cast("double")
    length = size(codes).cast("double")
    midpoint = (alphabet_size - 1) / 2
    num_pairs = length - 1

    def sum_adjacent_pairs(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = zip_with(
            F.slice(codes, 1, size(codes) - 1), F.slice(codes, 2, size(codes)), term_fn
        )
        return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

    def compute_class_term(class_pattern: str) -> tuple[Column, Column]:
        expected = length * regexp_count(alphabet, lit(class_pattern)) / alphabet_size
        term = try_divide(
            F.pow(regexp_count(token, lit(class_pattern)) - expected, 2), expected
        )
        return coalesce(term, lit(0.0)), (expected > 0).cast("int")

    chi_squared = alphabet_size / length * _sum_of_squared_counts(codes) - length
    cube_root_variance = 2 / (9 * (alphabet_size - 1))
    class_terms, class_present = zip(
        *map(compute_class_term, ("[A-Z]", "[a-z]", "[^A-Za-z]"))
    )
    return _named_struct(
        uniformity=(cbrt(chi_squared / (alphabet_size - 1)) - 1 + cube_root_variance)
        / sqrt(cube_root_variance),
        classes=reduce(add, class_terms),
        class_freedom=reduce(add, class_present) - 1,
        runs=-sum_adjacent_pairs(lambda a, b: signum((a - midpoint) * (b - midpoint)))
        / sqrt(num_pairs),
        serial=sum_adjacent_pairs(lambda a, b: (a - midpoint) * (b - midpoint))
        * 12
        / (alphabet_size * alphabet_size - 1)
        / sqrt(num_pairs),
    )


def _sum_of_squared_counts(codes: Column) -> Column:
    """Sum the squared symbol counts in one pass over the sorted codes: a symbol's r-th occurrence adds 2r - 1."""

    def accumulate(acc: Column, code: Column) -> Column:
        occurrences = when(acc["code"] == code, acc["copies"] + 1).otherwise(1)
        return _named_struct(
            code=code, copies=occurrences, total=acc["total"] + 2 * occurrences - 1
        )

    return aggregate(
        sort_array(codes),
        _named_struct(code=lit(-1), copies=lit(0), total=lit(0.0)),
        accumulate,
    )["total"]


def _benign_posterior(stats: Column, length: Column) -> Column:
    """Return the posterior probability that a token is benign rather than random, assuming equal priors."""
    serial_residual_sq = (
        stats["serial"] - _RUNS_SERIAL_CORRELATION * stats["runs"]
    ) ** 2 / (1 - _RUNS_SERIAL_CORRELATION**2)
    chi_squared = (
        stats["classes"]
        + stats["uniformity"] ** 2
        + stats["runs"] ** 2
        + serial_residual_sq
    )
    z_score = sqrt(2 * chi_squared) - sqrt(2 * (stats["class_freedom"] + 3) - 1)
    mean = _BENIGN_DEVIATION * sqrt(length)
    variance = 1 + _BENIGN_SPREAD**2 * length
    log_odds_random = (
        (z_score - mean) ** 2 / variance - z_score**2 + log(variance)
    ) / 2
    return 1 / (1 + exp(log_odds_random))


def _select_discoveries(tokens: Column, target_fdr: float) -> Column:
    """Rank tokens by ascending benign posterior and return the longest prefix with expected FDR within the target."""

    def score_token(token: Column) -> Column:
        length = token["end"] - token["start"]
        posterior = let(
            randomness_tests(token["text"]),
            lambda stats: _benign_posterior(stats, length),
        )
        return _named_struct(chance=posterior, start=token["start"], end=token["end"])

    def accumulate(acc: Column, token: Column) -> Column:
        next_acc = _named_struct(
            taken=acc["taken"] + 1, ordinary=acc["ordinary"] + token["chance"]
        )
        return when(
            next_acc["ordinary"] <= target_fdr * next_acc["taken"], next_acc
        ).otherwise(acc)

    def apply_fdr_cutoff(ranked: Column) -> Column:
        return F.slice(
            ranked,
            1,
            aggregate(
                ranked, _named_struct(taken=lit(0), ordinary=lit(0.0)), accumulate
            )["taken"],
        )

    scored_tokens = transform(
        F.filter(tokens, lambda token: ~token["text"].rlike(_EXCLUDED_TOKEN_PATTERN)),
        score_token,
    )
    return let(
        sort_array(F.filter(scored_tokens, lambda token: token["chance"].isNotNull())),
        apply_fdr_cutoff,
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (`text`, `start`, `end`) structs.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        ends = let(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            _prefix_sums,
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: _named_struct(
                text=match, start=end - F.length(match), end=end
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending element by element would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    exponents = sequence(lit(0), F.length(F.bin(size(numbers))) - 1)
    return aggregate(
        transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        numbers,
        add_shifted,
    )


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    return transform(
        matches,
        lambda match: _named_struct(
            start=match["start"], rank=lit(rank), end=match["end"]
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return named_struct(
        *(part for name, value in fields.items() for part in (lit(name), value))
    )
