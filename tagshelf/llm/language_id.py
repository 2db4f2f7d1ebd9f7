"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.corpus import checkpoint_and_clean_shuffle, decodable
from tagshelf.llm.kneser_ney import (
    CharacterModel,
    HashTable,
    extract_char_ngrams,
    compute_cross_entropies,
)
from tagshelf.llm.prefix_sums import with_prefix_sums
from tagshelf.llm.tasks import (
    ColumnBatch,
    get_field_ddl,
    map_batches,
    map_groups,
    slice_batches,
)
from tagshelf.operators.joins import join_with_preaggregation
from tagshelf.sources.sizes import measure_size

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_BYTES = 256 << 20

_LETTER_PATTERN = r"\p{L}"
_CALIBRATION_MODULUS = 5
_INVERSE_TEMPERATURE_GRID = np.geomspace(0.01, 10, 61)

# Cross-entropy variance falls with text length up to about this many characters. Beyond that, topic and style dominate.
_STABLE_ENTROPY_CHARS = 200


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their calibration statistics from held-out texts.

    Attributes:
        sharpness: Inverse temperature used to convert cross-entropy differences into probabilities.
        usual_bits: Median cross-entropy of each language's model on held-out texts in that language.
        usual_surprises: Length-normalized deviations of those texts from the median, in ascending order.
    """

    order: int
    models: Mapping[str, CharacterModel]
    sharpness: float = 1.0
    usual_bits: Mapping[str, float] = field(default_factory=dict)
    usual_surprises: np.ndarray = field(default_factory=lambda: np.empty(0))

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, and the number of characters it is averaged over."""
        ngrams = extract_char_ngrams(texts.to_pylist(), self.order)
        return compute_cross_entropies(list(self.models.values()), ngrams), np.maximum(
            np.diff(ngrams.offsets), 1
        )

    def surprises(
        self, lang_indices: np.ndarray, entropies: np.ndarray, char_counts: np.ndarray
    ) -> np.ndarray:
        """Return length-normalized anomaly scores for the given languages, or -inf for uncalibrated languages."""
        medians = np.array(
            [self.usual_bits.get(language, np.inf) for language in self.models]
        )
        return (entropies - medians[lang_indices]) / np.sqrt(
            1 / char_counts + 1 / _STABLE_ENTROPY_CHARS
        )


def fit_language_models(
    docs: DataFrame, order: int = 5, sample_chars: int = 8_000_000
) -> LanguageModels:
    """Train one model per language on rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample is bounded: ``sample_chars`` is split equally across languages, and each quota is filled with whole,
    distinct texts in hash order. If all of a language's texts exceed its quota, one is still sampled. A fifth of the
    sample is held out for calibration. Raises ``ValueError`` if the models exceed ``MAX_MODEL_BYTES``.
    """
    sample = sample_training_data(docs, sample_chars)
    model_schema = "lang string, grams binary, discounted binary, contexts binary, left_over binary"
    models_df = checkpoint_and_clean_shuffle(
        map_groups(
            sample.filter("NOT calibrates"),
            "lang",
            partial(_fit_language_model, order=order),
            model_schema,
        )
    )
    if measure_size(models_df).bytes > MAX_MODEL_BYTES:
        raise ValueError(
            "the models are too large to send to every executor; lower order or sample_chars"
        )
    models_by_lang = {
        row.lang: CharacterModel(
            _load_hash_table(row.grams, row.discounted),
            _load_hash_table(row.contexts, row.left_over),
        )
        for row in sorted(models_df.collect())
    }
    return _calibrate_models(
        LanguageModels(order, models_by_lang), sample.filter("calibrates")
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, reject_rate: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy``, ``typicality`` and ``rejected`` for each row.

    ``lang_pred`` is the language with the fewest bits per character over the whole text, with ties broken by name.
    ``score`` is its probability among the trained languages. To detect texts in other languages, ``typicality`` gives
    an empirical p-value: the fraction of calibration texts that fit their own language at least as poorly. A text is
    ``rejected`` if this is at most ``reject_rate``, which is therefore the approximate false rejection rate.

    Null texts, texts without letters, and all texts if no model was trained are labelled ``und`` and rejected, with
    scores of 0. Predictions depend only on the text, so duplicate rows get the same result. Other columns are ignored.
    """
    texts = docs.select("doc_id", decodable().alias("text")).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    prediction_schema = (
        "lang_pred string, score double, cross_entropy double, typicality double"
    )
    predict_fn = partial(
        _predict_batches, shared=docs.sparkSession.sparkContext.broadcast(models)
    )
    predictions = map_batches(
        texts, predict_fn, f"{get_field_ddl(docs, 'doc_id')}, {prediction_schema}"
    )
    return predictions.withColumn("rejected", F.col("typicality") <= reject_rate)


def is_held_out(modulus: int = 5) -> Column:
    """Return a predicate that selects test documents by a checksum of their id. Evaluates to null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 0


def sample_training_data(docs: DataFrame, sample_chars: int) -> DataFrame:
    """Return the checkpointed ``lang`` and ``text`` sample for training, with ``calibrates`` flagging held-out rows."""
    labelled = docs.select(F.col("lang").cast("string"), decodable().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    labelled = labelled.withColumn("draw", F.xxhash64("text"))
    text_lengths = checkpoint_and_clean_shuffle(
        labelled.select("lang", "draw", F.char_length("text").alias("chars")).distinct()
    )
    char_quota = sample_chars // max(text_lengths.select("lang").distinct().count(), 1)
    text_lengths = text_lengths.withColumn("too_long", F.col("chars") > char_quota)
    sampled_keys = with_prefix_sums(
        text_lengths, ["lang"], ["too_long", "draw"], "chars"
    )
    sampled_keys = sampled_keys.filter(
        f"chars_before = 0 OR chars_before + chars <= {char_quota}"
    )
    sampled_keys = sampled_keys.selectExpr(
        "lang",
        "draw",
        f"chars_before > 0 AND draw % {_CALIBRATION_MODULUS} = 0 AS calibrates",
    )
    texts = join_with_preaggregation(
        labelled,
        checkpoint_and_clean_shuffle(sampled_keys),
        ["lang", "draw"],
        lambda df: df.distinct(),
    )
    return checkpoint_and_clean_shuffle(texts.distinct())


def _fit_language_model(sample: pa.Table, order: int) -> ColumnBatch:
    model = CharacterModel.fit(extract_char_ngrams(sample["text"].to_pylist(), order))
    named_arrays = zip(
        ("grams", "discounted", "contexts", "left_over"),
        (*model.discounted, *model.left_over),
    )
    return {"lang": sample["lang"][:1]} | {
        name: [array.tobytes()] for name, array in named_arrays
    }


def _load_hash_table(keys: bytes, values: bytes) -> HashTable:
    return HashTable(np.frombuffer(keys, np.uint64), np.frombuffer(values, np.float32))


def _calibrate_models(models: LanguageModels, sample: DataFrame) -> LanguageModels:
    score_fn = partial(
        _score_batches, shared=sample.sparkSession.sparkContext.broadcast(models)
    )
    scored_rows = sorted(
        map_batches(
            sample, score_fn, "lang string, bits array<double>, chars long"
        ).collect()
    )
    if not scored_rows:
        return models
    languages, entropies, char_counts = map(np.array, zip(*scored_rows))
    lang_to_index = {language: index for index, language in enumerate(models.models)}
    labels = np.array([lang_to_index[row.lang] for row in scored_rows])
    true_lang_entropies = entropies[np.arange(len(labels)), labels]

    # Apply label smoothing, as in Platt scaling, so that a sample with no errors does not cause overconfidence.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(lang_to_index))[labels] * (1 - smoothing) + smoothing / len(
        lang_to_index
    )
    inverse_temperature = max(
        _INVERSE_TEMPERATURE_GRID,
        key=lambda value: np.sum(
            targets * _compute_log_posteriors(entropies, char_counts, value)
        ),
    )
    median_entropies = {
        str(language): float(np.median(true_lang_entropies[languages == language]))
        for language in np.unique(languages)
    }
    models = replace(
        models, sharpness=float(inverse_temperature), usual_bits=median_entropies
    )
    return replace(
        models,
        usual_surprises=np.sort(
            models.surprises(labels, true_lang_entropies, char_counts)
        ),
    )


def _compute_log_posteriors(
    entropies: np.ndarray, char_counts: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    """Return log posteriors, scaling logits by sqrt(length) because adjacent characters are strongly correlated."""
    logits = -inverse_temperature * np.sqrt(char_counts)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[ColumnBatch]:
    for batch in slice_batches(batches, "text"):
        entropies, char_counts = shared.value.measure(batch["text"])
        yield {"lang": batch["lang"], "bits": list(entropies), "chars": char_counts}


def _predict_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[ColumnBatch]:
    models: LanguageModels = shared.value
    languages = pa.array([*models.models, UNDETERMINED_LANGUAGE])
    calibration_scores = models.usual_surprises
    for batch in slice_batches(batches, "text"):
        is_scorable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
            models.models
        )
        pred_indices = np.full(len(batch), len(models.models))
        score, min_entropy, typicality = np.zeros((3, len(batch)))
        if is_scorable.any():
            entropies, char_counts = models.measure(batch["text"].filter(is_scorable))
            pred_indices[is_scorable], min_entropy[is_scorable] = entropies.argmin(
                axis=1
            ), entropies.min(axis=1)
            score[is_scorable] = np.exp(
                _compute_log_posteriors(entropies, char_counts, models.sharpness).max(
                    axis=1
                )
            )
            ranks = np.searchsorted(
                calibration_scores,
                models.surprises(
                    pred_indices[is_scorable], min_entropy[is_scorable], char_counts
                ),
            )
            typicality[is_scorable] = 1 - ranks / (len(calibration_scores) + 1)
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": languages.take(pred_indices),
            "score": score,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "typicality": typicality,
        }
