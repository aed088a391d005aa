"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the original documents and their labels. Every stage but
the last preserves its input columns. Each stage's output is materialized to shared storage and read back, so later
stages never recompute it. All stages process each text in full, using memory proportional to its length, and accept
empty input.

Texts are processed in small batches because the same executors retain memory from all five stages. `run` restores the
session config afterwards. When stages are called individually, the first one sets it for the rest of the session.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.batches import set_small_batch_conf, small_batches
from postwright.llm.columns import temp_column_names
from postwright.llm.mixing import explode_document_epochs
from postwright.llm.near_duplicates import drop_near_duplicates
from postwright.llm.quality import drop_rejected
from postwright.llm.queries import (
    mix_with_round_robin_weights,
    plan_packing,
    train_quality_ranker,
    write_sequences,
)
from postwright.llm.secret_scan import redact_secrets, scan_secrets
from postwright.session import new_scratch_path, write_scratch_table

log = logging.getLogger(__name__)

_OPERATOR_INPUTS = ("doc_id", "text", "source", "n_chars")
(_ASIDE,) = temp_column_names("aside")


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns temporary names so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in _OPERATOR_INPUTS else f"{_ASIDE}_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality ranker. Null texts are scored as empty; without labels, nothing is dropped."""
    set_small_batch_conf(spark)
    return drop_rejected(docs, train_quality_ranker(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def hide_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` to match.

    Documents without secrets, including null and empty texts, are unchanged. Texts already in `ledger` are not rescanned.
    """
    redacted_df = redact_secrets(
        scan_secrets(
            _alias_passthrough_columns(docs),
            ledger or new_scratch_path(spark, "ledger"),
        )
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _restore_input_columns(docs, redacted_df.withColumn("n_chars", n_chars))


def mix_to_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str, for_output: bool = False
) -> DataFrame:
    """Return one row each time the mix samples a document, keeping its id. Texts with no words are never sampled.

    If `for_output` is set, return the columns needed to write sequences instead: doc_id, text, shard and epoch.
    """
    sampled_df = explode_document_epochs(
        mix_with_round_robin_weights(_alias_passthrough_columns(docs))
    )
    return (
        sampled_df.select("doc_id", "text", "shard", "epoch")
        if for_output
        else _restore_input_columns(docs, sampled_df)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences, and write the sequences if `output` is given.

    A document sampled twice is packed twice, never into the same sequence. A null text yields only the EOS token.
    """
    return (
        write_sequences(docs, output) if output else plan_packing(docs, in_epochs=True)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    ledger: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir` and return each chunk's position in the sequences.

    `output` is a new directory for the training sequences, with one subdirectory per shard of the mix. `ledger` is a
    directory that caches secret scan results across runs. `work` is a new directory for stage outputs, by default on
    shared storage. The first two outputs still contain secrets, so delete `work` once the result has been consumed.
    """
    work = work or new_scratch_path(spark, "pipeline")
    log.info("The stages' results, of which two are not redacted, go to %s", work)
    stage_kwargs = {
        hide_secrets: {"ledger": ledger or f"{work}/ledger"},
        mix_to_weights: {"for_output": bool(output)},
        pack_sequences: {"output": output},
    }
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = write_scratch_table(
                stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})),
                folder=f"{work}/{name}",
            )
    return docs
