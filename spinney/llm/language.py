"""Bayesian language identification from a document's text and source.

The likelihood comes from a character trigram model. The prior comes from other texts on the same host,
smoothed hierarchically towards the domain, the top-level domain (TLD) and the corpus. The language
declared in the markup adds a likelihood ratio whose strength is estimated from the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from spinney.functions.draws import uniform
from spinney.limits import require_positive
from spinney.llm.addresses import extract_domain, extract_host, extract_tld
from spinney.llm.batches import (
    batch_to_columns,
    map_batches,
    map_chunks,
    map_texts,
    share,
    values,
)
from spinney.llm.characters import (
    GOLDEN_RATIO_MULTIPLIER,
    LETTER,
    SPACE,
    classify_code_points,
    folded,
)
from spinney.llm.corpus import deduplicate_by_id, text_bytes, exclude_documents
from spinney.operators.lookup import Lookup
from spinney.scratch import materialize, materialize_with_aggregate, materialized

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.8
# Maximum trigram hash buckets per language. Fewer are used if the model would exceed MODEL_CELLS.
MOST_SLOTS, MODEL_CELLS = 1 << 17, 1 << 25
# Log-probability drop per trigram for text in another language, and one trigram's random variation.
FOREIGN_NATS, CHANCE_NATS = 0.8, 2.0
SEGMENT_TRIGRAMS = 64
# Probability mass spread uniformly over all trigrams, to allow for names, loanwords and the like.
SMOOTHING_WEIGHT = 0.1
# Weight of a prior, as a pseudo-count of texts.
PRIOR_WEIGHT = 5.0
# Assumed accuracy of a declared language and of a country-code TLD before any text is observed.
TRUST_IN_MARKUP, TRUST_IN_SUFFIX = 0.9, 0.7
# Primary language for each country-code TLD.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}
CONTEXTS = ("declared", "suffix", "domain", "host")

DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""
)
HTML_BOILERPLATE_PATTERN = (
    r"(?is)<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
HTML_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams for each language, with ``und`` last.

    ``floors`` holds the minimum log-probability per trigram expected of text in each language.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    floors: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        """Return the log-likelihood of the full text under each language.

        Scores are divided by three because every character appears in three trigrams.

        ``und`` covers noise and unknown languages related to known ones. It outscores the best known
        language by the amount the text falls below the floors, less a length-dependent tolerance for
        random variation. Each segment is compared with its best-fitting language, so a mixture of known
        languages is not classified as unknown.
        """
        buckets = hash_trigrams(text, self.log_chances.shape[1])
        starts = np.arange(0, len(buckets), SEGMENT_TRIGRAMS)
        segment_scores = np.add.reduceat(
            self.log_chances.take(buckets, axis=1), starts, axis=1, dtype=np.float64
        )
        scores = segment_scores.sum(axis=1) / 3
        if len(scores) > 1:
            margins = segment_scores - self.floors[:, None] * np.minimum(
                len(buckets) - starts, SEGMENT_TRIGRAMS
            )
            total_margin = (
                margins[:-1].max(axis=0).sum() / 3
                + CHANCE_NATS * (len(buckets) / 3) ** 0.5
            )
            scores[-1] = max(scores[-1], scores[:-1].max() - total_margin)
        return scores


def train_language_model(
    docs: DataFrame, docs_per_language: int = 500
) -> LanguageModel:
    """Train a trigram model on a sample of about ``docs_per_language`` full texts per ``lang`` value.

    Documents are sampled by a hash of ``doc_id``. Unlabelled rows are ignored; if no row is labelled,
    the model has no known languages. All languages share a total of ``MODEL_CELLS`` counts. A language's
    floor is ``FOREIGN_NATS`` below the median leave-one-out score of its texts, but never below the
    score of uniform noise.
    """
    require_positive("docs_per_language", docs_per_language)
    labelled = docs.filter(col("lang") != UNDETERMINED).select(
        "doc_id", "lang", text_bytes()
    )
    doc_counts = Lookup.of(labelled.groupBy("lang").count(), ["lang"])
    language_ids = {
        name: i
        for i, name in enumerate(sorted(doc_counts.table.toArrow()["lang"].to_pylist()))
    }
    num_buckets = max(1, min(MOST_SLOTS, MODEL_CELLS // (len(language_ids) + 1)))

    def count_trigrams(language: str, text: bytes) -> Iterator[tuple]:
        yield language_ids[language], *np.unique(
            hash_trigrams(text, num_buckets), return_counts=True
        )

    sample_key = uniform(0, "language sample", "doc_id")
    sampled = (
        doc_counts.join(labelled)
        .filter(sample_key * col("count") < docs_per_language)
        .select("lang", "text")
    )
    doc_trigrams = map_texts(
        sampled, count_trigrams, "language int, slot array<int>, seen array<int>"
    )
    doc_trigrams = materialize(doc_trigrams.filter("size(slot) > 0"))
    grouped = doc_trigrams.selectExpr(
        "language", "inline(arrays_zip(slot, seen))"
    ).groupBy("language", "slot")
    language, buckets, frequencies = (
        column.to_numpy() for column in grouped.sum("seen").toArrow().columns
    )

    counts = np.zeros((len(language_ids) + 1, num_buckets), np.float32)
    counts[language, buckets], counts[-1] = frequencies, 1
    log_probs = _smoothed_log_probs(
        counts, counts.sum(axis=1, keepdims=True), num_buckets
    )
    floors = np.maximum(
        _leave_one_out_scores(doc_trigrams, counts) - FOREIGN_NATS, -np.log(num_buckets)
    )
    return LanguageModel((*language_ids, UNDETERMINED), log_probs, floors)


def _smoothed_log_probs(
    counts: np.ndarray, totals: np.ndarray, num_buckets: int
) -> np.ndarray:
    return np.log(
        (1 - SMOOTHING_WEIGHT) * np.maximum(counts, 0) / np.maximum(totals, 1)
        + SMOOTHING_WEIGHT / num_buckets
    )


def _leave_one_out_scores(doc_trigrams: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Return each language's median log-probability per trigram, holding out each text in turn."""
    broadcast = share(
        doc_trigrams.sparkSession, (counts, counts.sum(axis=1, dtype=np.float64))
    )

    def score_held_out(batch: pa.RecordBatch) -> dict:
        (counts, totals), scores = broadcast.value, []
        for language, buckets, frequencies in zip(
            *(values(batch, name) for name in batch.column_names)
        ):
            other_counts = (
                counts[language, buckets] - frequencies,
                totals[language] - frequencies.sum(),
            )
            scores.append(
                np.average(
                    _smoothed_log_probs(*other_counts, counts.shape[1]),
                    weights=frequencies,
                )
            )
        return {"language": batch["language"], "fit": scores}

    by_language = map_batches(
        doc_trigrams, score_held_out, "language int, fit double"
    ).groupBy("language")
    language, median = by_language.agg(F.median("fit")).toArrow().columns
    scores = np.full(len(counts), np.log(SMOOTHING_WEIGHT / counts.shape[1]))
    scores[language.to_numpy()] = median.to_numpy()
    broadcast.unpersist()
    return scores


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract each web page's ``id``, body ``text``, ``host`` and ``declared`` language."""
    text = regexp_replace(
        regexp_replace("html", HTML_BOILERPLATE_PATTERN, " "), HTML_MARKUP_PATTERN, " "
    )
    declared = lower(regexp_extract("html", DECLARED_LANGUAGE_PATTERN, 1))
    return pages.select("page_id", text, extract_host("url"), declared).toDF(
        "id", "text", "host", "declared"
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Map plain documents to the page feature schema, with ``source`` as the host and no declared language."""
    return docs.selectExpr("doc_id AS id", "text", "source AS host", "'' AS declared")


@materialized
def identify_languages(
    evidence: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each row's ``id``, predicted ``language``, ``confidence`` and text-only ``text_language``.

    A row is ``accepted`` if its language is known and its confidence is at least ``min_confidence``. Text
    that is null, has no letters or resembles no known language is labelled ``und``. A null or empty host
    or declared language is ignored, and ties are broken by language name. Each input row produces one
    output row, including duplicates, so empty input returns no rows. Texts are never truncated, and other
    columns are ignored.
    """
    languages = model.languages
    broadcast = share(evidence.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        scores = np.array(
            [broadcast.value.log_likelihoods(text) for text in values(chunk, "text")]
        )
        probs = _softmax(scores) * scores.any(axis=1, keepdims=True)
        return batch_to_columns(chunk) | {"fits": list(scores), "beliefs": list(probs)}

    context_columns = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("host", "declared")
    )
    schema = "id bigint, host string, declared string, fits array<double>, beliefs array<double>"
    scored = map_chunks(
        evidence.select("id", text_bytes(), *context_columns), score_chunk, schema
    )
    features = materialize(
        scored.withColumns(
            {"domain": extract_domain("host"), "suffix": extract_tld("host")}
        )
    )

    counts, cardinalities = _counts_by_context(features, len(languages))
    totals = counts.filter("context = 'corpus'").first()
    corpus_prior = _smooth_with_prior(
        np.array([totals.counts if totals else np.zeros(len(languages))]),
        1 / len(languages),
    )
    for context, cardinality in zip(CONTEXTS, cardinalities):
        context_counts = counts.filter(col("context") == context).selectExpr(
            f"value AS {context}", "counts"
        )
        counts_or_zeros = coalesce("counts", array_repeat(lit(0.0), len(languages)))
        features = Lookup(context_counts, [context], cardinality).join(features, "left")
        features = features.withColumn(f"in_{context}", counts_or_zeros).drop("counts")

    schema = "id bigint, language string, confidence double, text_language string"
    predictions = map_batches(
        features,
        lambda batch: _apply_context_priors(batch, languages, corpus_prior),
        schema,
    )
    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return predictions.withColumn("accepted", is_accepted)


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents accepted by ``identify_languages``, keeping all columns.

    Documents are first deduplicated with ``deduplicate_by_id``. Raises ``ValueError`` if the model has
    no known languages, since it would reject every document.
    """
    if model.languages == (UNDETERMINED,):
        raise ValueError(
            "the model knows no language: none of its documents had a label in lang"
        )
    docs = deduplicate_by_id(docs)
    predictions = identify_languages(
        extract_document_features(docs), model, min_confidence
    )
    return exclude_documents(
        docs, predictions.filter("NOT accepted").selectExpr("id AS doc_id")
    )


def hash_trigrams(text: bytes, num_buckets: int) -> np.ndarray:
    """Return the hash bucket of each trigram centred on a letter, treating non-letters as spaces."""
    code_points = folded(text)[0]
    is_letter = classify_code_points(code_points) & LETTER > 0
    padded = np.full(len(code_points) + 2, SPACE, np.uint64)
    np.copyto(padded[1:-1], code_points, where=is_letter)
    packed = padded[:-2] << np.uint64(42) | padded[1:-1] << np.uint64(21) | padded[2:]
    return (
        (packed.compress(is_letter) * GOLDEN_RATIO_MULTIPLIER >> 32) * num_buckets >> 32
    ).view(np.int64)


def _counts_by_context(
    features: DataFrame, num_languages: int
) -> tuple[DataFrame, list[int]]:
    """Return expected text counts per language by ``context`` and ``value``, and each context's cardinality."""
    pairs = ", ".join(
        ["'corpus', 'all'", *(f"'{context}', {context}" for context in CONTEXTS)]
    )
    stacked = features.selectExpr(
        f"stack({len(CONTEXTS) + 1}, {pairs}) AS (context, value)", "beliefs"
    )
    sums = array(*(F.sum(col("beliefs")[i]) for i in range(num_languages))).alias(
        "counts"
    )
    cardinality_exprs = ", ".join(
        f"count_if(context = '{context}')" for context in CONTEXTS
    )
    counts = stacked.filter("value != ''").groupBy("context", "value").agg(sums)
    return materialize_with_aggregate(counts, f"array({cardinality_exprs})")


def _apply_context_priors(
    batch: pa.RecordBatch, languages: tuple[str, ...], corpus_prior: np.ndarray
) -> dict:
    """Predict languages by combining text likelihoods with hierarchical context priors.

    Each level excludes the counts of the level below it, so that a text is not evidence for itself.
    """
    scores, text_probs, declared_counts, tld_counts, domain_counts, host_counts = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("fits", "beliefs", *(f"in_{context}" for context in CONTEXTS))
    )
    labels = np.array(languages, object)

    def build_prior(hints: np.ndarray, accuracy: float) -> np.ndarray:
        hint_probs = accuracy * (hints[:, None] == labels)
        return hint_probs + (1 - hint_probs.sum(axis=1, keepdims=True)) * corpus_prior

    tld_languages = np.array(
        [TLD_LANGUAGES.get(tld) for tld in values(batch, "suffix")], object
    )
    prior = build_prior(tld_languages, TRUST_IN_SUFFIX)
    for other_counts in (
        tld_counts - domain_counts,
        domain_counts - host_counts,
        host_counts - text_probs,
    ):
        prior = _smooth_with_prior(other_counts, prior)
    markup_ratio = (
        _smooth_with_prior(
            declared_counts - text_probs,
            build_prior(values(batch, "declared"), TRUST_IN_MARKUP),
        )
        / corpus_prior
    )
    posterior = _softmax(scores + np.log(prior * markup_ratio))
    has_letters = scores.any(axis=1)
    return {
        "id": batch["id"],
        "language": labels[np.where(has_letters, posterior.argmax(axis=1), -1)],
        "confidence": posterior.max(axis=1) * has_letters,
        "text_language": labels[np.where(has_letters, scores.argmax(axis=1), -1)],
    }


def _smooth_with_prior(counts: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    counts = np.maximum(counts, 0)
    return (counts + PRIOR_WEIGHT * prior) / (
        counts.sum(axis=1, keepdims=True) + PRIOR_WEIGHT
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
