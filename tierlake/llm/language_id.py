"""Language identification with an interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all training texts and derives continuation counts and discounted probabilities from them.
Each text is assigned the language whose model gives the lowest cross-entropy per symbol. It is rejected if that value
exceeds a length-dependent threshold calibrated on held-out texts, which catches unknown languages and gibberish.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.arrays import (
    SLICE_BYTES,
    split_into_blocks,
    lengths,
    batched_udf,
    to_struct_array,
)
from tierlake.llm.character_models import (
    CharacterModel,
    EncodedTexts,
    cross_entropies,
    count_ngrams,
)
from tierlake.sources.workspace import ScratchDir, scratch

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_COUNTS_SCHEMA = "lang string, held_back boolean, gram string, n long"
# Texts differ in topic, so the variance of their cross-entropy stops shrinking at about this many symbols.
_SYMBOLS_PER_TOPIC = 500
# About four standard deviations of one symbol's surprisal. Guards against calibrating on too few texts.
_MIN_MARGIN_BITS = 8.0


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language identifier.

    One in ``hold_back_one_in`` texts is held out to calibrate the margin, so that ``false_reject_rate`` of the
    held-out texts are rejected.

    The models keep every n-gram unless ``max_grams`` is set and their combined size exceeds it. In that case the
    rarest n-grams of the largest models are pruned with a warning, and their probability mass goes to shorter contexts.
    """

    order: int = 4
    hold_back_one_in: int = 10
    false_reject_rate: float = 0.002
    max_grams: int | None = None

    def __post_init__(self):
        if self.order < 2:
            raise ValueError("the order must be at least 2")


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their ``typical_bits`` per symbol, and the rejection ``margin`` above that baseline."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    alphabet_size: int
    typical_bits: tuple[float, ...]
    margin: float = _MIN_MARGIN_BITS


def train_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Train an identifier on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(settings.hold_back_one_in)) == 0
    labelled = (
        docs.select("lang", "text", is_holdout)
        .toDF("lang", "text", "held_back")
        .dropna()
    )
    with scratch(docs.sparkSession, "language-id") as scratch_dir:
        partial_counts = labelled.mapInArrow(
            lambda batches: _count(batches, settings.order), _COUNTS_SCHEMA
        )
        counts = scratch_dir.store(
            partial_counts.groupBy("lang", "held_back", "gram").agg(
                F.sum("n").alias("n")
            )
        )
        # If all of a language's texts are held out, fall back to training on them.
        train_splits = counts.groupBy("lang").agg(F.min("held_back").alias("held_back"))
        identifier = _load_identifier(
            _estimate_probabilities(
                counts.join(train_splits, ["lang", "held_back"]), scratch_dir, settings
            ),
            settings.order,
        )
        return _calibrate_identifier(
            identifier,
            labelled.where("held_back"),
            scratch_dir,
            settings.false_reject_rate,
        )


def identify_language(text: Column, identifier: LanguageIdentifier) -> Column:
    """Return a struct of the predicted ``lang``, ``score``, ``bits`` per symbol, ``n_symbols`` and ``rejected``.

    The score is the language's posterior among the trained languages, times a goodness-of-fit factor that drops to
    0.5 at the rejection threshold. Rows are scored independently.

    A text that is null or has no letters is labelled ``und``, scored 0 and rejected, as is every text if the
    identifier has no languages. Ties go to the first language by name.
    """
    return_schema = (
        "lang string, score double, bits double, n_symbols long, rejected boolean"
    )
    return batched_udf(partial(_identify_batch, identifier=identifier), return_schema)(
        text
    )


def remove_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Drop rows whose text is rejected by :func:`identify_language`."""
    return docs.where(~identify_language(F.col("text"), identifier).rejected)


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = (
            pa.table(batch)
            .drop_columns("text")
            .append_column("row", pa.array(np.arange(len(batch))))
        )
        for group in (
            labels.group_by(["lang", "held_back"], False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group.pop("row_list"))
            for row_slice in split_into_blocks(lengths(texts), SLICE_BYTES):
                for ngrams, counts in count_ngrams(
                    EncodedTexts.of(texts[row_slice], order)
                ):
                    label_columns = {
                        name: pa.repeat(value, len(counts))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {**label_columns, "gram": ngrams, "n": counts}
                    )


def _estimate_probabilities(
    counts: DataFrame, scratch_dir: ScratchDir, settings: LanguageSettings
) -> DataFrame:
    """Compute the discounted ``probability`` per ``lang`` and ``gram``, pruning to ``max_grams`` if it is set."""
    # Lower orders use continuation counts: the number of distinct preceding symbols, not the number of occurrences.
    counts_by_order = [
        counts.select("lang", "gram", "n", F.col("n").alias("occurrences"))
    ]
    for _ in range(1, settings.order):
        by_suffix = counts_by_order[-1].groupBy(
            "lang", F.substring("gram", 2, settings.order).alias("gram")
        )
        counts_by_order.append(
            by_suffix.agg(
                F.count("*").alias("n"), F.sum("occurrences").alias("occurrences")
            )
        )
    context_window = Window.partitionBy("lang", F.left("gram", F.length("gram") - 1))
    derived_columns = {
        "size": F.length("gram"),
        "total": F.sum("n").over(context_window),
        "band": F.floor(4 * F.log2("occurrences")),
    }
    ngrams = scratch_dir.store(
        reduce(DataFrame.union, counts_by_order).withColumns(derived_columns)
    )

    n_singletons = F.count_if(F.col("n") == 1)
    n_doubletons = F.count_if(F.col("n") == 2)
    discounts = ngrams.groupBy("lang", "size").agg(
        ((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)).alias("discount")
    )
    retained_ngrams = (
        ngrams
        if settings.max_grams is None
        else _prune_ngrams(ngrams, settings.max_grams)
    )
    return retained_ngrams.join(discounts, ["lang", "size"]).selectExpr(
        "lang", "gram", "(n - discount) / total AS probability"
    )


def _prune_ngrams(ngrams: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most ``max_grams`` n-grams, starting with each language's highest frequency band.

    The budget is shared evenly between languages, and any share that a small model leaves unused goes to the others.
    """
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("band"))
    bands = (
        ngrams.groupBy("lang", "band")
        .count()
        .withColumn("reach", F.sum("count").over(frequency_window))
    )
    remaining_budget = max_grams
    dropped_counts = Counter()
    retained_bands = []
    for lang, band, band_size, _ in bands.orderBy("reach", "lang").collect():
        if lang in dropped_counts or band_size > remaining_budget:
            dropped_counts[lang] += band_size
        else:
            retained_bands.append((lang, band))
            remaining_budget -= band_size
    if not dropped_counts:
        return ngrams
    log.warning(
        "dropped %d grams to stay within max_grams=%d: %s",
        dropped_counts.total(),
        max_grams,
        dict(dropped_counts),
    )
    retained_bands_df = ngrams.sparkSession.createDataFrame(
        retained_bands, "lang string, band long"
    )
    return ngrams.join(retained_bands_df, ["lang", "band"], "left_semi")


def _load_identifier(probabilities: DataFrame, order: int) -> LanguageIdentifier:
    """Build an uncalibrated identifier, which only rejects texts it predicts worse than a uniform model would."""
    table = probabilities.toArrow().sort_by(
        [("lang", "ascending"), ("gram", "ascending")]
    )
    languages = tuple(table["lang"].unique().to_pylist())
    language_tables = (
        table.filter(pc.equal(table["lang"], language)) for language in languages
    )
    models = tuple(
        CharacterModel.of(rows["gram"].to_pylist(), rows["probability"].to_numpy())
        for rows in language_tables
    )
    alphabet_size = len(pc.utf8_slice_codeunits(table["gram"], -1).unique()) + 1
    return LanguageIdentifier(
        languages,
        models,
        order,
        alphabet_size,
        (math.log2(alphabet_size),) * len(languages),
    )


def _calibrate_identifier(
    identifier: LanguageIdentifier,
    holdout: DataFrame,
    scratch_dir: ScratchDir,
    false_reject_rate: float,
) -> LanguageIdentifier:
    """Calibrate ``typical_bits`` and ``margin`` on the correctly classified held-out texts.

    Values are rounded first to bound the memory needed for exact percentiles.
    """
    predictions = holdout.select(
        F.col("lang").alias("label"),
        F.inline(F.array(identify_language(F.col("text"), identifier))),
    )
    correct_predictions = scratch_dir.store(
        predictions.where("lang = label AND n_symbols > 0").select(
            "lang", "bits", "n_symbols"
        )
    )
    medians = correct_predictions.groupBy("lang").agg(
        F.median(F.round("bits", 2)).alias("typical")
    )
    excess_bits = (F.col("bits") - F.col("typical")) / _relative_entropy_spread(
        F.col("n_symbols")
    )
    margin = (
        correct_predictions.join(medians, "lang")
        .agg(F.percentile(F.round(excess_bits, 1), 1 - false_reject_rate))
        .first()[0]
    )
    typical_bits = dict(zip(identifier.languages, identifier.typical_bits)) | dict(
        medians.collect()
    )
    return replace(
        identifier,
        typical_bits=tuple(typical_bits.values()),
        margin=max(margin or 0, _MIN_MARGIN_BITS),
    )


def _relative_entropy_spread(n_symbols):
    """Estimate the standard deviation of cross-entropy at a given text length, relative to that of one symbol."""
    return (1 / n_symbols + 1 / _SYMBOLS_PER_TOPIC) ** 0.5


def _identify_batch(texts: pa.Array, identifier: LanguageIdentifier) -> pa.Array:
    n_symbols, best_index, score, bits = (
        np.zeros(len(texts), dtype) for dtype in (np.int64, np.intp, float, float)
    )
    rejected = np.ones(len(texts), bool)
    if identifier.languages:
        encoded = EncodedTexts.of(texts, identifier.order)
        entropies = cross_entropies(
            encoded, identifier.models, identifier.alphabet_size
        )
        n_symbols = encoded.counts
        best_index = entropies.argmin(axis=1)
        bits = entropies.min(axis=1)
        posterior = 1 / np.exp2((bits[:, None] - entropies) * n_symbols[:, None]).sum(
            axis=1
        )
        excess_bits = (
            bits - np.take(identifier.typical_bits, best_index)
        ) / _relative_entropy_spread(n_symbols.clip(1))
        score = posterior / (1 + (excess_bits.clip(0) / identifier.margin) ** 2)
        rejected = excess_bits > identifier.margin
    is_empty = n_symbols == 0
    lang = pa.array([UNDETERMINED, *identifier.languages]).take(
        np.where(is_empty, 0, best_index + 1)
    )
    bits = pa.array(bits, mask=is_empty)
    return to_struct_array(
        lang=lang,
        score=score * ~is_empty,
        bits=bits,
        n_symbols=n_symbols,
        rejected=rejected | is_empty,
    )
