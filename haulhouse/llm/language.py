"""Language identification with an interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model has the lowest cross-entropy per character. Letters are
lower-cased, and runs of other characters collapse to one space. A 4-gram packs four 16-bit symbols into a long,
with the predicted symbol in the high bits, so Spark can derive lower-order n-grams and contexts with bit shifts.

N-grams are counted over all labelled texts and smoothed in Spark (Chen and Goodman, "An Empirical Study
of Smoothing Techniques for Language Modeling", 1998). Inference needs no shuffle if the models fit in memory.
Larger models stay in tables: tasks keep the frequent n-grams in memory and look up the rare ones with a join.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    map_batches,
    make_text_udf,
    run_starts,
    split_batches_by_bytes,
)
from haulhouse.llm.characters import Alphabet, pieces, mix64
from haulhouse.llm.frames import (
    digest,
    most_frequent,
    checkpoint_to_parquet,
    deterministic_uniform,
)
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.ranking import with_row_number

UNDETERMINED = "und"
NGRAM_ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")
_FOLDS = 5
_TEMPERATURES = np.geomspace(0.1, 100, 61)
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, cross_entropy: double, rejected: boolean>"
)

# Each distinct n-gram is looked up once per chunk, so larger chunks save more repeated lookups.
_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class SortedHashArray:
    """A lookup table of floats sorted by key hash, using 12 bytes per entry and binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashArray":
        """Build a lookup table from distinct ``keys`` and their ``values``."""
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """One language's model: ``P(symbol | context) = share(gram) + backoff(context) * P(symbol | shorter context)``."""

    lang: str
    shares: SortedHashArray
    backoffs: SortedHashArray
    max_entropy: float = math.inf  # texts with a higher cross-entropy are rejected


@dataclass(frozen=True)
class ModelTables:
    """Full models as maps keyed by language: discounted probability per ``gram`` and backoff weight per ``context``."""

    shares: DataFrame
    backoffs: DataFrame

    def surprises(self, ngrams_df: DataFrame, languages: list[str]) -> DataFrame:
        """Compute ``surprises``: the per-language surprisal, in bits, of the last symbol of each distinct 4-gram."""
        suffixes_df = (
            ngrams_df.select("gram")
            .distinct()
            .withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(NGRAM_ORDER))))
        )
        suffixes_df = suffixes_df.select(
            F.col("gram").alias("asked"), "order", _ngram_suffix().alias("gram")
        )
        suffixes_df = skew_aware_join(
            skew_aware_join(
                suffixes_df.withColumn("context", _ngram_context()), self.shares, "gram"
            ),
            self.backoffs,
            "context",
        )
        backoff_chain = F.array_sort(
            F.collect_list(F.struct("order", "share", "backoff")),
            lambda a, b: a.order - b.order,
        )

        def compute_surprisal(lang: Column) -> Column:
            def interpolate(prob: Column, step: Column) -> Column:
                backoff = F.try_element_at(step.backoff, lang)
                discounted_prob = F.try_element_at(step.share, lang)
                return prob * F.coalesce(backoff, F.lit(1.0)) + F.coalesce(
                    discounted_prob, F.lit(0.0)
                )

            return -F.log2(F.aggregate("chain", F.lit(2.0**-_SYMBOL_BITS), interpolate))

        chains_df = suffixes_df.groupBy(F.col("asked").alias("gram")).agg(
            backoff_chain.alias("chain")
        )
        return chains_df.select(
            "gram", F.transform(F.lit(languages), compute_surprisal).alias("surprises")
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model per trained language, sorted by language name.

    If ``tables`` is set, only frequent n-grams are in memory, each for all languages and with all its suffixes.
    """

    models: tuple[CharacterModel, ...]
    temperature: float = 1.0
    alphabet: Alphabet = field(
        default_factory=lambda: Alphabet(_encode_character, np.uint16), repr=False
    )
    tables: ModelTables | None = field(default=None, repr=False)

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, in bits per symbol, and its symbol count."""
        if self.tables:
            raise ValueError(
                "these models do not fit in memory; use identify_languages"
            )
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for rows, counts, ngrams in _extract_ngrams(texts, self.alphabet):
            codes, unique_ngrams = pd.factorize(ngrams)
            rows = rows[counts > 0]
            counts = counts[counts > 0]
            for model_bits, surprisals in zip(bits.T, self.surprises(unique_ngrams)):
                np.add.at(
                    model_bits,
                    rows,
                    np.add.reduceat(surprisals.take(codes), np.cumsum(counts) - counts),
                )
            np.add.at(lengths, rows, counts)
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def held_bits(self, texts: list[str]) -> Iterator[tuple]:
        """Score each text using only the in-memory n-grams.

        Yields the total surprisal per model, the symbol count, and the remaining n-grams with their counts.
        """
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        missing_ngrams = [[] for _ in texts]
        for rows, counts, ngrams in _extract_ngrams(texts, self.alphabet):
            codes, unique_ngrams = pd.factorize(ngrams)
            hashes, text_indices = mix64(unique_ngrams), np.repeat(rows, counts)
            in_memory = np.any(
                [
                    ~np.isnan(model.shares.get(hashes, math.nan))
                    for model in self.models
                ],
                axis=0,
            )
            for model_bits, surprisals in zip(
                bits.T, self.surprises(unique_ngrams) * in_memory
            ):
                model_bits += np.bincount(
                    text_indices, surprisals.take(codes), len(texts)
                )
            np.add.at(lengths, rows, counts)
            for row, piece_codes in zip(rows, np.split(codes, np.cumsum(counts)[:-1])):
                missing_ngrams[row].append(
                    unique_ngrams[piece_codes[~in_memory[piece_codes]]].view(np.int64)
                )
        for text_bits, length, parts in zip(bits, lengths, missing_ngrams):
            yield text_bits, length, *np.unique(
                np.concatenate(parts), return_counts=True
            )

    def surprises(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each 4-gram under each model."""
        probs = np.full((len(self.models), len(ngrams)), 2.0**-_SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            codes, suffixes = pd.factorize(
                ngrams >> np.uint64(_SYMBOL_BITS * (NGRAM_ORDER - order))
            )
            suffix_hashes = mix64(suffixes)
            context_hashes = mix64(suffixes & np.uint64(_context_mask(order)))
            for model_probs, model in zip(probs, self.models):
                model_probs *= model.backoffs.get(context_hashes, 1.0)[codes]
                model_probs += model.shares.get(suffix_hashes, 0.0)[codes]
        return -np.log2(probs)

    def identify(
        self, texts: list[str]
    ) -> Iterator[tuple[str, float, float | None, bool]]:
        """Return the predicted language, confidence, cross-entropy and rejection flag for each text."""
        return self.verdicts(*self.cross_entropies(texts), map(_has_letter, texts))

    def verdicts(
        self,
        entropies: np.ndarray,
        lengths: np.ndarray,
        has_letter_flags: Iterable[bool],
    ) -> Iterator[tuple]:
        """Yield the same predictions as :meth:`identify` from precomputed cross-entropies."""
        confidences = np.exp(_log_confidences(entropies, lengths, self.temperature))
        for has_letter, entropy, confidence in zip(
            has_letter_flags, entropies, confidences
        ):
            if self.models and has_letter:
                best_idx = entropy.argmin()
                model = self.models[best_idx]
                yield model.lang, confidence[best_idx], entropy[best_idx], bool(
                    entropy[best_idx] > model.max_entropy
                )
            else:
                yield UNDETERMINED, 0.0, None, True


def train_language_identifier(
    labelled_df: DataFrame,
    discount: float = 0.75,
    max_grams: int = 1_000_000,
    false_rejections: float = 0.01,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of ``labelled_df``, ignoring rows where either is null.

    No n-grams are pruned. At most ``max_grams`` across all languages are held in memory and the rest are
    looked up in tables, so the limit affects performance but not results.

    Calibration uses five-fold cross-validation over all texts, with duplicates assigned to the same fold. Each
    fold is scored by models trained on the others. The scores determine the softmax temperature and a per-language
    cross-entropy threshold, exceeded by at most a ``false_rejections`` fraction of that language's distinct texts.
    A language with too few texts to calibrate rejects nothing.
    """
    fold = F.floor(deterministic_uniform(F.lit("calibration"), "text") * _FOLDS)
    train_df = labelled_df.select("lang", fold.alias("fold"), "text").dropna()
    counts_df = (
        _count_ngrams(train_df)
        .groupBy("fold", "lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    # Trial i holds out fold i. The last trial has no matching fold, so it trains on all texts.
    counts_df = counts_df.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(_FOLDS)))
    ).filter("trial <> fold")
    counts_df = checkpoint_to_parquet(
        counts_df.groupBy("trial", "lang", "gram").agg(F.sum("count").alias("count"))
    )
    ngrams_df = checkpoint_to_parquet(_kneser_ney(counts_df, discount))

    def build_trial_identifier(trial_idx: int) -> LanguageIdentifier:
        return _build_identifier(
            ngrams_df.filter(F.col("trial") == trial_idx), max_grams
        )

    fold_scores = [
        checkpoint_to_parquet(
            _score_held_out(
                train_df.filter(F.col("fold") == i), build_trial_identifier(i)
            )
        )
        for i in range(_FOLDS)
    ]
    identifier = build_trial_identifier(_FOLDS)
    temperature = _fit_temperature(fold_scores)
    thresholds = _calibrate_entropy_thresholds(fold_scores, false_rejections)
    models = tuple(
        replace(model, max_entropy=thresholds.get(model.lang, math.inf))
        for model in identifier.models
    )
    return replace(identifier, models=models, temperature=temperature)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add a ``language`` struct column, predicted only from each row's full ``text``.

    ``lang`` is the trained language with the lowest ``cross_entropy``, with ties broken by name. ``score`` is its
    calibrated confidence among the trained languages, and ``rejected`` is true if the cross-entropy exceeds that
    language's threshold. Null texts and texts without letters are labelled ``und`` with score 0 and rejected,
    as is every text if the identifier has no models. Rows are scored independently, so duplicates, null ids
    and empty input need no special handling. An existing ``language`` column is replaced.
    """
    if not identifier.tables:
        return docs.withColumn(
            "language",
            make_text_udf(identifier.identify, _PREDICTION_SCHEMA, _CHUNK_SIZE)("text"),
        )
    local_identifier = replace(identifier, tables=None)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            entropies = (
                batch["entropies"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(local_identifier.models))
            )
            predictions = local_identifier.verdicts(
                entropies, batch["length"].to_numpy(), batch["lettered"].to_pylist()
            )
            yield batch["key"], list(predictions)

    predictions_df = checkpoint_to_parquet(
        map_batches(
            _score_texts_by_join(docs, identifier),
            predict_batches,
            f"key binary, language {_PREDICTION_SCHEMA}",
        )
    )
    keyed_df = docs.withColumn("language", digest("text"))
    columns = [
        predictions_df.language if name == "language" else keyed_df[i]
        for i, name in enumerate(keyed_df.columns)
    ]
    return keyed_df.join(
        predictions_df, keyed_df.language == predictions_df.key, "left"
    ).select(columns)


def _score_texts_by_join(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Score each distinct text, joining to the model tables for n-grams that are not in memory.

    Returns ``key`` (the text digest), ``entropies``, ``length`` and ``lettered`` (whether the text contains a letter).
    """
    local_identifier = replace(identifier, tables=None)
    languages = [model.lang for model in identifier.models]
    score_udf = make_text_udf(
        lambda texts: (
            (_has_letter(text), *parts)
            for text, parts in zip(texts, local_identifier.held_bits(texts))
        ),
        "struct<lettered: boolean, bits: array<double>, length: long, gram: array<long>, times: array<long>>",
        _CHUNK_SIZE,
    )
    scores_df = docs.select(digest("text").alias("key"), score_udf("text").alias("fit"))
    scores_df = checkpoint_to_parquet(
        scores_df.dropDuplicates(["key"]).select("key", "fit.*")
    )
    rare_ngrams_df = scores_df.select("key", F.inline(F.arrays_zip("gram", "times")))
    surprisals_df = skew_aware_join(
        rare_ngrams_df,
        checkpoint_to_parquet(identifier.tables.surprises(rare_ngrams_df, languages)),
        "gram",
        "inner",
    )
    sums = [
        F.sum(F.col("times") * F.col("surprises")[i]) for i in range(len(languages))
    ]
    totals_df = skew_aware_join(
        scores_df, surprisals_df.groupBy("key").agg(F.array(sums).alias("added")), "key"
    )
    entropies = F.expr(
        "transform(bits, (own, number) -> (own + coalesce(added[number], 0)) / greatest(length, 1))"
    )
    return totals_df.select("key", entropies.alias("entropies"), "length", "lettered")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _encode_character(character: str) -> int:
    """Encode a character in 16 bits. Letters above U+FFFF are mapped into the otherwise unused surrogate range."""
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 2**_SYMBOL_BITS else 0xD800 + code_point % 0x800


def _context_mask(order: int) -> int:
    return 2 ** (_SYMBOL_BITS * (order - 1)) - 1


def _ngram_suffix() -> Column:
    """Return the last ``order`` symbols of the 4-gram in ``gram``."""
    return F.expr(f"shiftrightunsigned(gram, {_SYMBOL_BITS} * ({NGRAM_ORDER} - order))")


def _ngram_context() -> Column:
    """Return all but the last symbol of a ``gram`` of length ``order``."""
    return F.col("gram").bitwiseAND(
        F.expr(f"shiftleft(1L, {_SYMBOL_BITS} * (order - 1)) - 1")
    )


def _extract_ngrams(
    texts: list[str], alphabet: Alphabet
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per batch, each piece's text index and symbol count, and the 4-gram ending at each symbol."""
    for batch in pieces(texts, _CHUNK_SIZE, portion=2 * _CHUNK_SIZE, gap=NGRAM_ORDER):
        symbols = alphabet(batch.points)
        target_mask = symbols != _SPACE
        target_mask[1:] |= target_mask[:-1]
        keep_mask = target_mask.copy()
        keep_mask[batch.starts[:, None] - np.arange(1, NGRAM_ORDER)] = (
            True  # keep each piece's left padding as its initial context
        )
        symbols = symbols[keep_mask]
        ngrams = np.ndarray(
            len(symbols) - NGRAM_ORDER + 1, "<u8", symbols, strides=symbols.itemsize
        )
        yield batch.rows, np.add.reduceat(
            target_mask, batch.starts, dtype=np.int64
        ), ngrams[target_mask[keep_mask][NGRAM_ORDER - 1 :]]


def _count_ngrams(texts_df: DataFrame) -> DataFrame:
    """Compute partial 4-gram counts by ``lang`` and ``fold``."""
    alphabet = Alphabet(_encode_character, np.uint16)

    def count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_bytes(batches, "text", 8 * _CHUNK_SIZE):
            groups = defaultdict(list)
            for lang, fold, text in zip(*batch.to_pydict().values()):
                groups[lang, fold].append(text)
            for key, group in groups.items():
                for _, _, ngrams in _extract_ngrams(group, alphabet):
                    ngrams.sort()
                    starts = run_starts(ngrams)
                    keys = [pa.repeat(value, len(starts)) for value in key]
                    yield *keys, ngrams[starts].view(np.int64), np.diff(
                        starts, append=len(ngrams)
                    )

    return map_batches(
        texts_df, count_batch_ngrams, "lang string, fold long, gram long, count long"
    )


def _kneser_ney(counts_df: DataFrame, discount: float) -> DataFrame:
    """Compute the discounted conditional probability (``share``) and relative ``frequency`` of n-grams of all orders.

    Lower orders use continuation counts (distinct preceding symbols) instead of occurrence counts. A context has
    at most one row per symbol, so window partitions stay small however frequent the context is.
    """
    model_keys = ["trial", "lang"]
    totals_df = counts_df.groupBy(*model_keys).agg(F.sum("count").alias("total"))
    order = F.col("order")
    suffixes_df = counts_df.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(NGRAM_ORDER)))
    ).withColumns(
        {
            "ending": _ngram_suffix(),
            "extended": F.expr(
                f"shiftrightunsigned(gram, {_SYMBOL_BITS} * greatest({NGRAM_ORDER - 1} - order, 0))"
            ),
        }
    )
    ngrams_df = suffixes_df.groupBy(
        *model_keys, order, F.col("ending").alias("gram")
    ).agg(
        F.sum("count").alias("occurrences"),
        F.count_distinct("extended").alias("continuations"),
    )
    count = F.when(order == NGRAM_ORDER, F.col("occurrences")).otherwise(
        F.col("continuations")
    )
    context = _ngram_context()
    discounted_prob = (count - discount) / F.sum(count).over(
        Window.partitionBy(*model_keys, context)
    )
    return skew_aware_join(ngrams_df, totals_df, model_keys, "inner").select(
        *model_keys,
        "gram",
        context.alias("context"),
        discounted_prob.alias("share"),
        F.expr("occurrences / total AS frequency"),
    )


def _build_identifier(ngrams_df: DataFrame, max_grams: int) -> LanguageIdentifier:
    """Build an identifier from ``ngrams_df``, using each context's leftover probability mass as its backoff weight.

    A suffix is at least as frequent as its n-gram, so every in-memory n-gram also has its suffixes in memory.
    """
    leftover_mass = F.greatest(1 - F.sum("share"), F.lit(1e-15)).cast("float")
    backoffs_df = ngrams_df.groupBy("lang", "context").agg(
        leftover_mass.alias("backoff")
    )
    probs_df = ngrams_df.select("lang", "gram", "context", F.col("share").cast("float"))
    tables = None
    if ngrams_df.count() > max_grams:
        tables = ModelTables(
            _collect_language_maps(probs_df, "gram", "share"),
            _collect_language_maps(backoffs_df, "context", "backoff"),
        )
        max_frequencies_df = ngrams_df.groupBy("gram").agg(
            F.max("frequency").alias("frequency")
        )
        probs_df = most_frequent(
            checkpoint_to_parquet(
                skew_aware_join(probs_df, max_frequencies_df, "gram", "inner")
            ),
            "frequency",
            max_grams,
        )
        used_backoffs_df = skew_aware_join(
            backoffs_df.filter("context <> 0"),
            probs_df.select("context").distinct(),
            "context",
            "left_semi",
        )
        backoffs_df = backoffs_df.filter("context = 0").unionByName(
            used_backoffs_df
        )  # keep the empty context for every language
    probs_pdf = probs_df.drop("context").toArrow().to_pandas()
    backoffs_pdf = backoffs_df.toArrow().to_pandas()

    def build_lookup(
        pdf: pd.DataFrame, lang: str, key_col: str, value_col: str
    ) -> SortedHashArray:
        lang_pdf = pdf[pdf.lang == lang]
        return SortedHashArray.of(
            lang_pdf[key_col].to_numpy().view(np.uint64), lang_pdf[value_col].to_numpy()
        )

    models = tuple(
        CharacterModel(
            lang,
            build_lookup(probs_pdf, lang, "gram", "share"),
            build_lookup(pdf, lang, "context", "backoff"),
        )
        for lang, pdf in backoffs_pdf.groupby("lang")
    )
    return LanguageIdentifier(models, tables=tables)


def _collect_language_maps(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return checkpoint_to_parquet(
        df.groupBy(key_col).agg(
            F.map_from_entries(F.collect_list(F.struct("lang", value_col))).alias(
                value_col
            )
        )
    )


def _log_confidences(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute a log-softmax over languages. Logits scale with sqrt(length) because symbols are not independent."""
    excess_entropies = entropies - entropies.min(axis=1, keepdims=True, initial=np.inf)
    logits = -excess_entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _score_held_out(
    held_out_df: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Compute ``entropies`` and ``length`` per distinct ``lang`` and text ``key``, skipping untrained languages.

    ``truth`` is the index of the labelled language in ``entropies``.
    """
    languages = [model.lang for model in identifier.models]
    supported_df = held_out_df.filter(F.col("lang").isin(languages))
    if identifier.tables:
        scores_df = skew_aware_join(
            supported_df.select("lang", digest("text").alias("key")),
            _score_texts_by_join(supported_df, identifier),
            "key",
        )
    else:
        score_udf = make_text_udf(
            lambda texts: zip(
                *(part.tolist() for part in identifier.cross_entropies(texts))
            ),
            "struct<entropies: array<double>, length: long>",
            _CHUNK_SIZE,
        )
        scores_df = supported_df.select(
            "lang", digest("text").alias("key"), score_udf("text").alias("fit")
        )
        scores_df = scores_df.select("lang", "key", "fit.*")
    label_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    labelled_scores_df = scores_df.select(
        "lang", "key", "entropies", "length", label_idx.cast("int").alias("truth")
    )
    return labelled_scores_df.filter("length > 0").dropDuplicates(["lang", "key"])


def _fit_temperature(fold_scores: list[DataFrame]) -> float:
    """Return the temperature that minimises log loss across all folds. Losses are summed on the executors."""

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            entropies = batch["entropies"].flatten().to_numpy().reshape(len(batch), -1)
            lengths, label_indices = batch["length"].to_numpy(), (
                np.arange(len(batch)),
                batch["truth"].to_numpy(),
            )
            losses = (
                -_log_confidences(entropies, lengths, temperature)
                for temperature in _TEMPERATURES
            )
            yield _TEMPERATURES, *zip(
                *(
                    (len(batch), loss[label_indices].sum(), loss.mean(axis=1).sum())
                    for loss in losses
                )
            )

    loss_dfs = (
        map_batches(
            scores_df,
            compute_losses,
            "temperature double, texts long, own double, even double",
        )
        for scores_df in fold_scores
    )
    sums = (F.sum(name).alias(name) for name in ("texts", "own", "even"))
    totals = sorted(
        reduce(DataFrame.unionByName, loss_dfs)
        .groupBy("temperature")
        .agg(*sums)
        .collect()
    )
    if not totals:
        return 1.0

    # As in Platt scaling, apply label smoothing that decreases with the number of texts.
    smoothing = 1 / (totals[0].texts + 2)
    return min(
        totals, key=lambda total: (1 - smoothing) * total.own + smoothing * total.even
    ).temperature


def _calibrate_entropy_thresholds(
    fold_scores: list[DataFrame], false_rejections: float
) -> dict[str, float]:
    """Compute a conformal cross-entropy threshold per language as an exact quantile of the scores from all folds."""
    entropies_df = reduce(DataFrame.unionByName, fold_scores).selectExpr(
        "lang", "key", "entropies[truth] AS entropy"
    )
    ranked_df = with_row_number(
        entropies_df, [F.col("entropy"), F.col("key")], ["lang"]
    )
    is_threshold_row = F.col("position") == F.ceil(
        (F.col("group_size") + 1) * (1 - false_rejections)
    )
    return dict(ranked_df.filter(is_threshold_row).select("lang", "entropy").collect())
