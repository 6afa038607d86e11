"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text. Encoding a phrase costs
log2 of the reference length in bits, so phrases per byte multiplied by that cost estimates the cross entropy. The
language with the lowest estimate is predicted.
"""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cityreach.llm.batches import expand_counts, make_text_udf, to_utf8_buffer
from cityreach.llm.corpus import document_key, semi_join_documents
from cityreach.llm.suffix_automaton import (
    MAX_TEXT_BYTES,
    build_automaton,
    count_phrases,
)
from cityreach.operators.ranking import sample_groups
from cityreach.operators.skew import task_count
from cityreach.sources.scratch import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"
# Parsing is vectorised across segments, so a long text takes no more iterations than a short one.
SEGMENT_BYTES = 256

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class LanguageModel(NamedTuple):
    """A trained model: the sorted language labels, each with its cost per phrase in bits and its packed automaton."""

    languages: list[str]
    phrase_bits: np.ndarray
    automata: Broadcast


def train_language_model(
    labelled_docs: DataFrame,
    sample_documents: int = 500,
    reference_bytes: int = 1 << 17,
    max_languages: int = 200,
) -> LanguageModel:
    """Build one suffix automaton per language from rows with a non-null ``lang`` and a letter in ``text``.

    Each language is trained on at most ``sample_documents`` distinct texts, sampled by hash. Segments are taken
    round-robin until the reference reaches ``reference_bytes``, so long texts do not dominate. An automaton uses
    about 12 bytes per reference byte. To bound the broadcast size, exceeding ``max_languages`` raises ``ValueError``.
    """
    if not SEGMENT_BYTES <= reference_bytes <= MAX_TEXT_BYTES:
        raise ValueError(
            f"reference_bytes must be between {SEGMENT_BYTES} and {MAX_TEXT_BYTES}"
        )
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.select("doc_id", "lang", "text").filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    )
    doc_keys = (
        valid_docs.select("lang", document_key(valid_docs))
        .groupBy("lang", "doc.text_hash")
        .agg(F.min("doc").alias("doc"))
    )
    sampled_keys = materialize(
        sample_groups(materialize(doc_keys), ["lang"], "text_hash", sample_documents)
    )
    n_languages = sampled_keys.select("lang").distinct().count()
    if n_languages > max_languages:
        raise ValueError(
            f"the labels name {n_languages} languages; max_languages is {max_languages}"
        )

    def train_language(sample: pa.Table) -> pa.Table:
        reference = _build_reference_text(
            sample["text"].combine_chunks().sort(), reference_bytes
        )
        automaton = build_automaton(reference).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "length": [len(reference)],
                "automaton": [automaton],
            }
        )

    model_rows = sorted(
        semi_join_documents(valid_docs, sampled_keys)
        .select("lang", "text")
        .repartition(task_count(spark, n_languages, 1), "lang")
        .distinct()
        .groupBy("lang")
        .applyInArrow(train_language, "lang string, length long, automaton binary")
        .collect()
    )
    automata = spark.sparkContext.broadcast(
        [np.frombuffer(row.automaton, np.int32) for row in model_rows]
    )
    return LanguageModel(
        [row.lang for row in model_rows],
        np.log2([row.length for row in model_rows]),
        automata,
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict the language from ``text`` alone, as a struct of ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score (0 to 1) is the predicted language's probability among the model's languages, times the fraction of
    bytes that continue a phrase, so it is also low for text that fits none of them. Ties go to the first language in
    sorted order. The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    languages, phrase_bits, automata = model
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        _PREDICTION_SCHEMA
    )
    if not languages:
        return undetermined

    def predict_batch(texts: pa.Array) -> pa.Array:
        data, offsets = _normalise(texts)
        lengths = np.diff(offsets)
        phrase_counts = _cross_parse(data, offsets, automata.value)
        bits = phrase_counts * phrase_bits[:, None]
        best_lang_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        continuation_ratio = (
            lengths - phrase_counts[best_lang_idx, np.arange(len(texts))]
        ) / np.maximum(lengths - 1, 1)
        score = continuation_ratio / np.exp2(min_bits - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages).take(best_lang_idx), score, min_bits / lengths],
            ["lang_pred", "score", "bits_per_byte"],
        )

    return when(
        _has_letter(text), make_text_udf(predict_batch, _PREDICTION_SCHEMA)(text)
    ).otherwise(undetermined)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Filter to rows whose ``text`` matches one of the model's languages with a score above ``min_score``.

    An empty model cannot score texts, so it only drops those that are null or have no letters.
    """
    if not model.languages:
        log.warning(
            "No language was learned, so no document is rejected for its language"
        )
        return docs.filter(_has_letter(docs["text"]))
    return docs.filter(predict_language(docs["text"], model).score > min_score)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a lowercased ``to_utf8_buffer``, with one space at each text's ends and per run of ASCII non-letters."""
    space = pa.scalar(" ", texts.type)
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(
            space, pc.utf8_lower(texts.fill_null("")), space, space
        )
    )
    data = _LETTER_OR_SPACE[data]
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _split_into_segments(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and length of each segment."""
    text_idx, segment_idx = expand_counts(-(-np.diff(offsets) // SEGMENT_BYTES))
    starts = offsets[text_idx] + segment_idx * SEGMENT_BYTES
    return text_idx, starts, np.minimum(offsets[text_idx + 1] - starts, SEGMENT_BYTES)


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    data, offsets = _normalise(texts)
    text_idx, starts, lengths = _split_into_segments(offsets)
    round_robin_order = np.argsort(starts - offsets[text_idx], kind="stable")
    selected = np.sort(
        round_robin_order[np.cumsum(lengths[round_robin_order]) <= max_bytes]
    )
    segment_idx, byte_offset = expand_counts(lengths[selected])
    return data[starts[selected][segment_idx] + byte_offset].tobytes()


def _cross_parse(
    data: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]
) -> np.ndarray:
    """Return phrase counts indexed by automaton and text."""
    text_idx, starts, lengths = _split_into_segments(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    text_idx, starts, lengths = (
        text_idx[longest_first],
        starts[longest_first],
        lengths[longest_first],
    )
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))
    bytes_by_step = [
        data[starts[:count] + step] for step, count in enumerate(active_counts)
    ]
    return np.array(
        [
            np.bincount(text_idx, count_phrases(automaton, bytes_by_step))
            for automaton in automata
        ]
    )
