"""Each corpus operator applied to a whole table, as ``query(spark, data_dir) -> DataFrame``.

A query returns one row per input row, with digests in place of long texts and lists. The
``*_SQL`` constants are brute-force DuckDB reference queries for the results SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from flowlantern.llm.columns import in_fold, text_or_empty
from flowlantern.llm.decontamination import find_contamination
from flowlantern.llm.jaccard_join import jaccard_join
from flowlantern.llm.language_id import LanguageIdentifier
from flowlantern.llm.line_dedup import drop_repeated_lines
from flowlantern.llm.mixing import plan_mix, with_copy_counts
from flowlantern.llm.quality_classifier import QualityClassifier
from flowlantern.llm.quality_rules import apply_quality_rules
from flowlantern.llm.secret_scan import BASE_RULES, BlobLedger
from flowlantern.llm.suffix_tree import SuffixTreeModel
from flowlantern.llm.url_filter import UrlRule, label_pages_by_content, classify_urls
from flowlantern.runtime import new_scratch_path
from flowlantern.sources.tables import load_table

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
MIX_CONFIG = {"weights": (5, 2, 1), "volume": 1.5, "max_rate": 2}


def _array_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's low-quality page rate."""
    pages = load_table(spark, data_dir, "pages")
    verdicts = classify_urls(
        pages.select("page_id", "url"), label_pages_by_content(pages), URL_RULES
    )
    return verdicts.drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram word overlap with the benchmark, and the matching items."""
    tables = (load_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _array_digest(col("item_ids")).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_ALPHANUMERIC_WORDS} AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ')
        FOR i IN range(1, len(words) - width + 2)]) AS spelled
    FROM items
), doc_windows AS (
    SELECT doc, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS spelled
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc, item, unnest(range(start, start + width)) AS word
        FROM doc_windows JOIN item_windows USING (spelled)
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of 4-word shingles."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join(documents, width=4, percent=85).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on three of four label folds and score every document."""
    documents = load_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = QualityClassifier.fit(
        documents, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document, starting from an empty ledger."""
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    ledger = BlobLedger(spark, new_scratch_path(spark))
    return ledger.scan(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        _array_digest(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    documents = load_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed = with_copy_counts(documents, plan_mix(documents, **MIX_CONFIG))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds and predict the language of every document."""
    documents = load_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the rules."""
    return apply_quality_rules(load_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *[
            "base_failed",
            "kept",
            size("removed_lines").alias("n_removed_lines"),
            "lost_share",
        ],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and summarize each remaining text."""
    documents = load_table(spark, data_dir, "documents")
    return drop_repeated_lines(documents, min_documents=10, min_length=1).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS MATERIALIZED (
    SELECT doc, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT row_number() OVER () AS doc, doc_id, split(coalesce(text, ''), chr(10)) AS parts,
            split({_LOWER_TEXT}, chr(10)) AS lowered
        FROM documents
    )
), verdicts AS (
    SELECT key, key <> '' AND count(DISTINCT doc) >= 10 AS goes FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
        AS kept_sha256
FROM lines JOIN verdicts USING (key) GROUP BY doc, doc_id
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on nine of ten folds and compute each document's log probability."""
    documents = load_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = SuffixTreeModel.fit(documents.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        *["doc_id", held_out.alias("held_out"), "n_tokens", "n_known", train_tokens],
        *["base_score", "score"],
    )
