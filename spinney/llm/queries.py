"""Predefined queries: each applies one operator to a full corpus table and reports per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from spinney.llm.best_fit import pack_best_fit, split_documents
from spinney.llm.byte_tokens import ByteEncoder
from spinney.llm.collocations import top_collocations
from spinney.llm.corpus import read_corpus, join_annotations
from spinney.llm.decontamination import find_benchmark_matches
from spinney.llm.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
    train_language_model,
)
from spinney.llm.lexical_index import build_index
from spinney.llm.lexical_search import search
from spinney.llm.line_dedup import dedup_lines
from spinney.llm.near_dedup import near_duplicates
from spinney.llm.neighbors import nearest_neighbors
from spinney.llm.packing import tokenize_and_split, pack_pieces
from spinney.llm.phrase_graph import build_phrase_graph
from spinney.llm.pii import find_personal_data, train_tagger
from spinney.llm.pii_examples import generate_training_examples
from spinney.llm.pii_patterns import PATTERNS
from spinney.llm.sharding import write_shards
from spinney.llm.substring_dedup import remove_repeats, find_repeated_passages
from spinney.llm.tokens import WordEncoder
from spinney.llm.url_filter import UrlRule, filter_urls
from spinney.scratch import new_folder

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, replacing each piece's token IDs with a checksum."""
    pieces = tokenize_and_split(read_corpus(spark, sf_dir), WordEncoder(vocabulary))
    return pack_pieces(
        pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's links."""
    return filter_urls(read_corpus(spark, sf_dir, "pages"), URL_RULES)


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a hash of the remaining text.

    ``n_repeated_words`` counts the words covered by repeated 50-word passages, including passages that
    have too few bytes to be removed.
    """
    docs = read_corpus(spark, sf_dir)
    word_counts = (
        find_repeated_passages(docs)
        .groupBy("doc_id")
        .agg(expr("sum(end - start) AS words"))
    )
    return join_annotations(remove_repeats(docs), word_counts, "left").selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "coalesce(words, 0) AS n_repeated_words",
    )


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and return per-document counts and a hash of the remaining text."""
    deduplicated = dedup_lines(read_corpus(spark, sf_dir).select("doc_id", "text"))
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return deduplicated.selectExpr("doc_id", "n_lines", "n_dropped", digest_expr)


LOWERED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SHARED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({LOWERED_TEXT_SQL}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line_key FROM lines),
holders AS (SELECT line_key, count(DISTINCT doc_id) AS docs, max(doc_id) AS keeper FROM keyed GROUP BY ALL),
judged AS (
    SELECT *, length(line_key) >= 20 AND docs >= 3 AND doc_id <> keeper AS dropped
    FROM keyed JOIN holders USING (line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""


def shuffled_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None, num_shards: int = 16
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts, write them, and return a manifest."""
    return write_shards(
        read_corpus(spark, sf_dir), output or new_folder(spark), num_shards
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count and closest match, preferring full items."""
    docs = read_corpus(spark, sf_dir)
    matches = (
        find_benchmark_matches(docs, read_corpus(spark, sf_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(
            expr("count(*) AS n_items"),
            expr(
                "min(struct(excerpt, edits, item_id, start, end, covered)) AS closest"
            ),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.*",
        )
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose ID is divisible by 50."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return nearest_neighbors(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def corpus_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has a ``doc_id`` or a ``page_id``."""
    docs = read_corpus(spark, sf_dir)
    model = train_language_model(docs)
    doc_langs = identify_languages(
        extract_document_features(docs), model
    ).withColumnRenamed("id", "doc_id")
    page_langs = identify_languages(
        extract_page_features(read_corpus(spark, sf_dir, "pages")), model
    )
    return doc_langs.unionByName(
        page_langs.withColumnRenamed("id", "page_id"), allowMissingColumns=True
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash of pattern matches, plus all pattern and tagger spans."""
    pii = find_personal_data(
        read_corpus(spark, sf_dir), train_tagger(generate_training_examples(spark))
    )
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return pii.withColumn(
        "base", expr("filter(spans, span -> span.by_pattern)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({spans_template.format('base')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with word-bigram Jaccard similarity >= 0.8 and mark the first of each as kept."""
    return near_duplicates(read_corpus(spark, sf_dir), words=2, similarity=0.8)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({LOWERED_TEXT_SQL}, '[^ \t-\r]+') AS w FROM documents),
words AS (SELECT doc_id, len(w) AS total, unnest(w) AS word, unnest(w[2:]) AS next_word FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM words WHERE next_word IS NOT NULL OR total = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    return top_collocations(
        build_phrase_graph(read_corpus(spark, sf_dir), order=4, min_count=30),
        count=2000,
    )


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({LOWERED_TEXT_SQL}, '[.,;:!?\n-\r]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
spans AS (
    SELECT lang, unnest([w[i : i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
    FROM split, range(1, 5) AS sizes(size)),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM spans GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 30),
free AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND longer.phrase <> c.phrase AND 100 * longer.a >= 80 * c.a
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
scored AS (
    SELECT c.lang, phrase, a, one.f AS l, other.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM free c
    JOIN counts one ON one.lang = c.lang AND one.words = c.words[:k]
    JOIN counts other ON other.lang = c.lang AND other.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000"""


def best_fit_pieces(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Best-fit pack all documents into 1,024-token sequences, with a checksum of each piece's token IDs."""
    pieces = split_documents(read_corpus(spark, sf_dir), ByteEncoder(vocabulary))
    return pack_best_fit(
        pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    )


def benchmark_search_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return search(
        build_index(read_corpus(spark, sf_dir)),
        read_corpus(spark, sf_dir, "benchmark"),
        k=10,
    )


TERMS_SQL = rf"unnest(regexp_extract_all({LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH_HITS_SQL = f"""
WITH postings AS (
    SELECT *, count(*) AS tf FROM (SELECT doc_id, {TERMS_SQL} AS term FROM documents) GROUP BY doc_id, term),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n) AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, docs),
normalisers AS (SELECT doc_id, 10 + 90 * n * docs // total AS m FROM lengths, corpus),
asked AS (SELECT DISTINCT * FROM (SELECT item_id, {TERMS_SQL} AS term FROM benchmark)),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
