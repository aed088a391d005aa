"""Corpus operators with their production settings, exposed as functions of `(spark, folder)`.

The folder contains the tables `documents`, `labels`, `embeddings` and `pages`, each as `NAME.parquet`. Queries that can
be expressed in SQL have a DuckDB reference file of the same name alongside, and the tests compare the two results.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm import (
    language,
    mixing,
    packing,
    quality,
    secret_scan,
    top_k,
    url_filter,
)
from postwright.llm.batches import small_batches
from postwright.llm.columns import in_fold
from postwright.llm.digests import EMPTY_SHA256, hash_ids_by_key
from postwright.llm.line_frequency import remove_frequent_lines
from postwright.llm.near_duplicates import jaccard_join
from postwright.llm.periodic_runs import find_periodic_runs
from postwright.llm.prefix_trie import build_prefix_trie
from postwright.llm.sharding import assign_shards
from postwright.llm.surrogates import replace_personal_data
from postwright.llm.text_metrics import with_text_metrics
from postwright.llm.tokens import get_tokenizer_path
from postwright.operators.ordering import number_rows
from postwright.session import new_scratch_path, write_scratch_table

log = logging.getLogger(__name__)

NUM_SHARDS = 24
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER, END_ID = "word_bpe_49k.json", 1
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)

# Spark redacts the values of config keys containing "secret" from its logs.
SURROGATE_KEY_CONF = "spark.postwright.surrogateSecret"
_DEMO_SURROGATE_KEY = "for trials only"

_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def _read_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def train_quality_ranker(spark: SparkSession, folder: str) -> quality.Ranker:
    """Train a ranker on the folder's labels, holding out one of five folds."""
    preferences = quality.preferences_from_labels(
        _read_table(spark, folder, "labels").filter(~in_fold(0, 5))
    )
    return quality.fit_ranker(_read_table(spark, folder), preferences)


def mix_with_round_robin_weights(documents: DataFrame) -> DataFrame:
    """Mix documents, assigning weights round-robin to their sources in sorted order, nulls last."""
    sources = number_rows(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "turn",
        start=0,
    )
    weights = sources.withColumn(
        "weight", F.lit(list(SOURCE_WEIGHTS))[F.col("turn") % len(SOURCE_WEIGHTS)]
    )
    return mixing.mix_sources(documents, weights, MIX_BUDGET, MAX_EPOCHS, NUM_SHARDS)


def plan_packing(documents: DataFrame, in_epochs: bool = False) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    return packing.plan_sequences(
        documents, get_tokenizer_path(TOKENIZER), END_ID, in_epochs=in_epochs
    ).select(*_PLACEMENT_COLUMNS)


def write_sequences(mixed: DataFrame, output: str) -> DataFrame:
    """Pack the output of `explode_document_epochs`, write it to a new folder by shard, and return piece placements.

    A sequence never spans two shards or two epochs, so it never contains the same piece twice.
    """
    group_cols = ["shard", "epoch"]
    pieces = packing.tokenize_pieces(
        mixed, get_tokenizer_path(TOKENIZER), END_ID, carry=group_cols
    )
    with small_batches(mixed.sparkSession):
        packed = write_scratch_table(packing.pack_pieces(pieces, apart=group_cols))
        sequences = packing.assemble_sequences(
            packed.repartitionByRange("shard", "sequence_id"), apart=group_cols
        )
        sequences.write.partitionBy("shard").parquet(output)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(*_PLACEMENT_COLUMNS)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating identical texts."""
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(_read_table(spark, folder), NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_table(spark, folder), count_links=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    documents = _read_table(spark, folder).withColumn("held_out", in_fold(2, 4))
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    return language.identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix takes from each document, and the first shard that receives any of them."""
    first_shard = F.array_min("pieces.shard").alias("first_shard")
    return mix_with_round_robin_weights(_read_table(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", first_shard
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in each text with surrogates, using the key from the session config."""
    if (
        key := spark.conf.get(SURROGATE_KEY_CONF, _DEMO_SURROGATE_KEY)
    ) == _DEMO_SURROGATE_KEY:
        log.warning(
            "Using the public trial key, with which anyone can test guesses; set %s",
            SURROGATE_KEY_CONF,
        )
    replaced = replace_personal_data(_read_table(spark, folder), key.encode())
    return replaced.select(
        "doc_id",
        "text",
        F.size("replaced").cast("bigint").alias("n_replaced"),
        "replaced",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's metrics, and whether it passes the rules and is kept after per-source frequent line removal."""
    evaluated = remove_frequent_lines(with_text_metrics(_read_table(spark, folder)))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    is_kept = ~F.col("base_failed") & ~F.col("depleted")
    return evaluated.select(
        "doc_id", *metric_cols, is_kept.alias("kept"), "n_removed_lines"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality score and predicted label of each document."""
    held_out = in_fold(0, 5).alias("held_out")
    predicted = F.col("accepted").cast("int").alias("predicted")
    scored = quality.score_quality(
        _read_table(spark, folder),
        train_quality_ranker(spark, folder),
        pass_mark=QUALITY_THRESHOLD,
    )
    return scored.select("doc_id", held_out, "score", predicted)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product of every 20th embedding, with components quantized to 1/64."""
    vectors = _read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 64).alias("vector")
    )
    return top_k.top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Return the counts and spans of the secrets in each document. Without a `ledger`, every blob is scanned.

    A base rule's span covers its whole match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        *(replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES),
        *secret_scan.FORMAT_RULES,
    ]
    return secret_scan.scan_secrets(
        _read_table(spark, folder), ledger or new_scratch_path(spark, "ledger"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement of every document piece in sequences of at most 2,048 tokens."""
    return plan_packing(_read_table(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the host and path of each page's URL, the longest matching rule, and whether the page is allowed."""
    classified = url_filter.classify_urls(
        _read_table(spark, folder, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def report_shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return statistics for each node of the prefix trie, with a checksum of the conv_ids that end at that node."""
    trie = build_prefix_trie(turns, conversations)
    nodes = trie.nodes.join(
        hash_ids_by_key(trie.ends, "node", "conv_id", "ends_sha256"), "node", "left"
    )
    stat_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return nodes.select(*stat_cols, "ends_sha256").fillna(EMPTY_SHA256, ["ends_sha256"])


def report_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's run count and longest run, with checksums of all runs and of the collapsed text."""

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        )

    def longest_first_key(run: Column) -> Column:
        return F.struct(
            -run.length,
            *(
                run[name].cast("bigint").alias(name)
                for name in ("start", "period", "length")
            ),
        )

    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("collapsed_text", F.lit("")), r"[\t-\r]\s*+| \s++", " "
        )
    )
    with_runs = find_periodic_runs(documents).withColumn(
        "longest", F.array_min(F.transform("runs", longest_first_key))
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(f"longest.{name}" for name in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )
