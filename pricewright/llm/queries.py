"""Jobs that run each corpus operator on the ``documents`` table of a data directory.

Where the full result would be as large as the corpus, the job reports SHA-256 digests instead, so
that two runs can still be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
)

from pricewright.llm import (
    decontamination,
    language_id,
    language_model,
    lexical_index,
    lexical_search,
    license_scan,
    line_dedup,
    packing,
    prefix_trie,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
)
from pricewright.llm.documents import text_or_empty
from pricewright.runtime import new_temp_path
from pricewright.sources.files import read_parquet
from pricewright.sources.readers import require_columns

_REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
_LANGUAGE_MODEL_FOLDS = 5
_TOXICITY_FOLDS = 3
_LANGUAGE_ID_FOLDS = 3
_IDS_PER_RUN_BITS = 16
_DIGESTS_PER_BATCH = 10_000


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table and check that the required ones are present.

    ``table`` is one of ``documents``, ``benchmark``, ``labels`` or ``conversations``.
    """
    path = f"{data_dir}/{table}.parquet"
    df = read_parquet(spark, path)
    require_columns(df, _REQUIRED_COLUMNS[table], path)
    return df


def is_held_out(n_folds: int) -> Column:
    """Return a predicate holding out one in ``n_folds`` rows by id hash; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split (two thirds) of ``labels`` for the toxicity classifier."""
    return read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(_TOXICITY_FOLDS)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the four fifths not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(_LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals[0].total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped duplicate lines and a digest of the remaining text."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics and its results under the minimal and standard policies."""
    metrics = quality_rules.compute_quality_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
    )


def quality_rule_ablations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the quality metrics and use them to compute an ablation for each rule of each policy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = quality_rules.save_quality_metrics(
        docs, output_dir or new_temp_path(spark, "quality-ledger")
    )
    return quality_rules.compute_rule_ablations(metrics)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans as ``kind:start:end``, without the secret values.

    The counts and ``base_sha256`` cover pattern matches only; ``spans`` also includes secrets
    validated by decoding.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the item ids."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with match locations and similarity."""
    scanned_docs = license_scan.find_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scanned_docs.select("doc_id", "licenses", "license_matches")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words and report the removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id",
        (col("removed_chars") > 0).alias("has_repeat"),
        "removed_chars",
        "removed_spans",
        "text",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with capacities of 512 to 8,192 tokens."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    ``predicted`` uses the default threshold, and ``rejected`` uses the row's own ``threshold``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.classify_toxicity(
        docs, read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(_TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = lexical_index.build_index(read_corpus_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_corpus_table(spark, data_dir, "benchmark"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on the two thirds not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    require_columns(docs, ["lang"], "documents")
    held_out = is_held_out(_LANGUAGE_ID_FOLDS)
    classifier = language_id.train_language_id(docs.where(~held_out))
    predictions = language_id.identify_languages(docs, classifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def trie_report(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """Report each node, with its saved bytes as ``saved_tokens`` and a digest of the ids ending there.

    ``ends_sha256`` hashes the comma-separated ids in ascending order. They are concatenated in runs
    of bounded length and hashed incrementally, so the ids of a heavily duplicated conversation are
    never all in memory at once.
    """
    node_key = ["conv_id", "depth"]
    digests = (
        trie.endings.groupBy(
            *node_key, shiftright("member_id", _IDS_PER_RUN_BITS).alias("run")
        )
        .agg(
            array_join(sort_array(collect_list("member_id")).cast("array<string>"), ",")
        )
        .toDF(*node_key, "run", "ids")
        .repartition(*node_key)
        .sortWithinPartitions(*node_key, "run")
        .mapInArrow(
            _digest_sorted_groups, "conv_id long, depth long, ends_sha256 string"
        )
    )
    grouped_nodes = trie.grouped.join(digests, node_key, "left")
    fallback_id = expr("IF(n_ends = 1, string(conv_id), '')")
    return grouped_nodes.unionByName(trie.tails, allowMissingColumns=True).select(
        *node_key,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        col("saved_bytes").alias("saved_tokens"),
        coalesce("ends_sha256", sha2(fallback_id, 256)).alias("ends_sha256"),
    )


def _digest_sorted_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        runs = (run for batch in batches for run in batch.to_pylist())
        for (conv_id, depth), node_runs in groupby(
            runs, itemgetter("conv_id", "depth")
        ):
            digest = hashlib.sha256(next(node_runs)["ids"].encode())
            for run in node_runs:
                digest.update(f",{run['ids']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    return (
        pa.RecordBatch.from_pylist(rows)
        for rows in batched(iter_digests(), _DIGESTS_PER_BATCH)
    )
