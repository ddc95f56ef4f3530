"""Credential detection in text, using only built-in Spark functions.

Three regexes match the well-known formats. For everything else, two character-level Markov models are
trained on labelled samples: one on random strings, one on ordinary words and identifiers. A long
token is classified as a secret if the log-likelihood ratio of the two favours the random model.

Scanning is a single projection with no shuffle. Only the transition counts, at most 2 x 128 x 128
values, are collected to the driver; their log ratios are embedded in the query plan as a literal.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.frames import bounded_sample, text_or_empty

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Patterns for a credential keyword with its assigned value, a cloud access key id, and a hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
MIN_ASSIGNED_LENGTH = 12

_TOKEN_CHARACTERS = "[A-Za-z0-9+/_-]"
_ALPHABET_SIZE = 66
_NUM_ASCII_CODES = 128
_SPAN_FIELDS = ("kind", "start", "end")

# Words common in source code, paths and config, which the ordinary-text model would not learn from prose alone.
CODE_VOCABULARY = """
abstract account action adapter add address application array async attribute auth base64 bean buffer build builder
button cache callback channel check class client column command component config configuration connection constant
container content context controller convert count create current data database default delete descriptor directory
document element enable error event exception execute export factory field file filter format function get handler
header http image impl import index input instance int32 interface internal item java json key label layout length
library list listener load local logger manager map max message method min model module name network node number
object option output package parameter parse path pool process property provider public query queue read register
request resource response result schema search server service session set settings sha256 size source src state
static status storage stream string system table target template test text thread timeout type update url user utf8
util v1 v2 validate value version view window write x86 2019 2024 01 10
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (in nats) of random versus ordinary text for each ASCII character transition."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token: positive if it looks random, negative if it looks ordinary."""
        lookup = F.split(
            F.lit(",".join(f"{ratio:.3g}" for ratio in self.log_ratios)), ","
        ).cast("array<float>")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Fit both Markov models on ``samples``, which has a ``token`` column and a boolean ``is_secret`` column.

    Rows with a null in either column are ignored. ``smoothing`` is added to every count (additive smoothing), so
    with no samples the two models are identical and no token is classified as random.
    """
    transitions = samples.dropna(subset="is_secret").select(
        "is_secret", F.explode(_transitions(F.col("token")))
    )
    counts = {
        label: [[0] * _NUM_ASCII_CODES for _ in range(_NUM_ASCII_CODES)]
        for label in (True, False)
    }
    for is_secret, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_secret][transition // _NUM_ASCII_CODES][
            transition % _NUM_ASCII_CODES
        ] = count

    def to_log_probs(next_char_counts: list[int]) -> list[float]:
        total = sum(next_char_counts) + smoothing * _ALPHABET_SIZE
        return [math.log((count + smoothing) / total) for count in next_char_counts]

    secret_logps, ordinary_logps = (
        [logp for row in counts[label] for logp in to_log_probs(row)]
        for label in (True, False)
    )
    return SecretModel(
        tuple(
            secret - ordinary for secret, ordinary in zip(secret_logps, ordinary_logps)
        )
    )


def generate_training_samples(docs: DataFrame, max_docs: int = 500) -> DataFrame:
    """Generate synthetic training samples from at most ``max_docs`` texts of an unlabelled corpus.

    Negative samples are words from the corpus and :data:`CODE_VOCABULARY`, joined in common identifier styles.
    Positive samples are hash digests in the encodings commonly used for keys.
    """

    def hash_index(salt: int, n_options: int) -> Column:
        return F.pmod(F.hash(F.lit(salt), "phrase"), n_options)

    def choose(salt: int, *options: Column) -> Column:
        return F.elt(hash_index(salt, len(options)) + 1, *options)

    phrases = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]{2,} [A-Za-z]{2,} [A-Za-z]{2,}\b"), 0
    )
    sampled = bounded_sample(docs.select("text"), max_docs).select(
        F.explode(phrases).alias("phrase")
    )
    vocabulary = F.split(F.lit(" ".join(CODE_VOCABULARY)), " ")
    code_phrase = F.concat_ws(
        " ", *(vocabulary[hash_index(salt, len(CODE_VOCABULARY))] for salt in range(3))
    )
    seeds = sampled.repartition("phrase").distinct()
    seeds = seeds.withColumns(
        {"words": choose(3, F.col("phrase"), code_phrase), "hex": F.sha2("phrase", 256)}
    )
    seeds = seeds.withColumn("base64", F.base64(F.unhex("hex")))

    cased = choose(4, F.lower("words"), F.upper("words"), F.initcap("words"))
    identifier = F.replace(
        cased, F.lit(" "), choose(5, *map(F.lit, ["", "", "_", "-", "/"]))
    )
    stripped_base64 = F.regexp_replace("base64", "[+/]", "")
    encodings = [
        F.col("hex"),
        F.upper("hex"),
        F.col("base64"),
        F.translate("base64", "+/", "-_"),
    ]
    secret = choose(
        6,
        *encodings,
        stripped_base64,
        F.upper(stripped_base64),
        F.lower(stripped_base64),
    )
    return seeds.select(
        F.stack(F.lit(2), F.lit(False), identifier, F.lit(True), secret).alias(
            "is_secret", "token"
        )
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_evidence: float = 12.0,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every finding in ``text``, sorted by start and then kind.

    Offsets are in code points and the end is exclusive. The kinds ``assign``, ``access`` and ``hex`` are the
    leftmost, non-overlapping matches of their patterns; an assignment's span includes its keyword. The kind
    ``random`` is any token of at least ``min_length`` characters that contains a letter and has a log-likelihood ratio
    above ``min_evidence`` nats. Findings of different kinds may overlap, as a pattern and the model often agree.

    Null and empty texts have no findings. Rows are processed independently, so duplicate rows, null ids and empty
    input need no special handling. An existing ``secrets`` column is replaced.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (model.evidence(match) > min_evidence)

    token_pattern = f"(?<!{_TOKEN_CHARACTERS}){_TOKEN_CHARACTERS}{{{min_length},}}"
    findings = F.concat(
        _find_matches("assign", ASSIGNMENT_PATTERN, has_long_value),
        _find_matches("access", ACCESS_KEY_PATTERN),
        _find_matches("hex", HEX_PATTERN),
        _find_matches("random", token_pattern, looks_random),
    )
    sorted_findings = F.transform(
        F.sort_array(findings),
        lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    return docs.withColumn("secrets", sorted_findings)


def _transitions(token: Column) -> Column:
    """Encode a token's character bigrams as integers. Repeated characters, as in ``-----``, carry no signal and are skipped."""
    bigrams = F.regexp_extract_all(
        token, F.lit(rf"(?=(({_TOKEN_CHARACTERS})(?!\2){_TOKEN_CHARACTERS}))"), 1
    )
    return F.transform(
        bigrams,
        lambda bigram: F.ascii(bigram) * _NUM_ASCII_CODES
        + F.ascii(F.substring(bigram, 2, 1)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``; Spark does not reuse subexpressions across lambda calls."""
    return F.transform(F.array(value), body)[0]


def _prefix_sums(values: Column, length: Column) -> Column:
    """Compute prefix sums by recursive doubling, which is O(n log n) where appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(length).cast("int")), values, add_shifted
    )


def _find_matches(
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True),
) -> Column:
    """Return the spans of the valid matches of a pattern in ``text``. Offsets are prefix sums of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        fields = (
            (end - F.length(match)).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
        )
        return F.when(is_valid(match), F.struct(*fields, F.lit(kind).alias("kind")))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text_or_empty(), pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, _prefix_sums(lengths, F.size(matches)), build_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _let(
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), locate_matches
    )
