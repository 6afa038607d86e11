"""Token counts and coarse topic labels for corpora that lack this metadata."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from cityreach.llm.batches import make_text_udf, to_utf8_buffer
from cityreach.llm.corpus import document_key

DEFAULT_TOPIC = "general"
# RE2 patterns that indicate each topic, matched case-insensitively.
TOPIC_PATTERNS = {
    "legal": r"\b(licen[sc]e[ds]?|copyright|rights reserved|warranty|liability|privacy policy|terms of use)\b",
    "technical": r"\b(api|token|secret|password|server|database|compiler|function)\b|_key\b|\b\d+\.\d+\.\d+\.\d+\b",
    "contact": r"\w@[\w.-]+\.[a-z]{2,}|\b(contact|phone|e-?mail|address)\b",
}


def profile_documents(
    docs: DataFrame, topic_patterns: Mapping[str, str] = TOPIC_PATTERNS
) -> DataFrame:
    """Return each row's ``doc``, ``source`` and ``lang``, plus the fields computed by ``profile_text``."""
    profiled_df = docs.select(
        document_key(docs),
        "source",
        "lang",
        profile_text(docs["text"], topic_patterns).alias("found"),
    )
    return profiled_df.select("doc", "source", "lang", "found.*")


def profile_text(
    text: Column, topic_patterns: Mapping[str, str] = TOPIC_PATTERNS
) -> Column:
    """Return a struct of ``topic`` and ``n_tokens``, the number of words split on ASCII spaces and control characters.

    The topic with the most pattern matches is chosen. Ties go to the first topic listed, and texts with no matches
    get ``general``. Null text is treated as empty.
    """
    topics = [DEFAULT_TOPIC, *topic_patterns]
    patterns = list(topic_patterns.values())

    def profile_batch(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        match_counts = [
            pc.count_substring_regex(texts, pattern, ignore_case=True).to_numpy()
            for pattern in patterns
        ]
        topic = pa.array(topics).take(
            np.argmax([np.zeros(len(texts)), *match_counts], axis=0)
        )
        return pa.StructArray.from_arrays(
            [topic, _count_words(texts)], ["topic", "n_tokens"]
        )

    return make_text_udf(profile_batch, "struct<topic: string, n_tokens: long>")(text)


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    is_separator = data <= ord(" ")
    follows_separator = np.concatenate([[True], is_separator])
    follows_separator[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_separator[:-1] & ~is_separator), offsets)
    )
