import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from postwright.llm.queries import TOKENIZER
from postwright.llm.secret_scan import update_ledger
from postwright.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from postwright.session import write_scratch_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_words,
    make_document_rows,
    make_edge_case_documents,
    prose,
    write_documents,
)


def write_labeled_snapshot(
    snapshot_dir, rows: list[dict], labels: dict[int, int]
) -> str:
    columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), snapshot_dir / "labels.parquet")
    return write_documents(snapshot_dir, rows)


def results_by_stage(spark, docs, snapshot_dir: str) -> list[list]:
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_scratch_table(stage(spark, docs, snapshot_dir))
        results.append(docs.collect())
    return results


def test_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    # The low-quality texts and the password are synthetic.
    clean_texts = [prose(seed) for seed in range(30)]
    noisy_texts = [prose(seed).replace(" ", "### ") for seed in range(30, 40)]
    texts = [
        *clean_texts,
        *noisy_texts,
        clean_texts[0],
        replace_words(clean_texts[1], 50),
        f"{prose(42)} password=madeup-value",
    ]
    rows = [
        row | {"source": "ab"[row["doc_id"] % 2], "n_chars": len(row["text"])}
        for row in make_document_rows(*texts)
    ]
    snapshot_dir = write_labeled_snapshot(
        tmp_path, rows, {doc_id: int(doc_id < 30) for doc_id in range(15, 37)}
    )
    docs = spark.read.parquet(f"{snapshot_dir}/documents.parquet")
    filtered, deduplicated, redacted, mixed, packed = results_by_stage(
        spark, docs, snapshot_dir
    )

    assert sorted(row.doc_id for row in filtered) == [*range(30), 40, 41, 42]
    assert sorted(row.doc_id for row in deduplicated) == [*range(30), 42]
    (changed_row,) = set(redacted) - set(deduplicated)
    assert (
        changed_row.text == f"{prose(42)} password=[SECRET]"
        and changed_row.n_chars == len(changed_row.text)
    )
    assert set(mixed) <= set(redacted) and Counter(row.source for row in mixed) in (
        {"a": 32, "b": n} for n in (14, 15)
    )
    assert Counter(segment.doc_id for segment in packed) == Counter(
        row.doc_id for row in mixed
    )
    assert len({(segment.doc_id, segment.sequence_id) for segment in packed}) == len(
        packed
    )
    assert sorted(corpus_pipeline.run(spark, snapshot_dir).collect()) == sorted(packed)


def test_written_sequences_contain_redacted_texts_per_shard(spark, tmp_path):
    # The password is fake.
    texts = [
        *(prose(seed, 30 * seed + 5) for seed in range(40)),
        f"{prose(40)} password=madeup-value",
    ]
    rows = [
        row | {"source": "a" if row["doc_id"] % 4 < 2 else "b"}
        for row in make_document_rows(*texts)
    ]
    output_dir, ledger_path, work_dir = (
        str(tmp_path / name) for name in ("sequences", "ledger", "work")
    )
    original_conf = spark.conf.getAll
    placements = corpus_pipeline.run(
        spark,
        write_labeled_snapshot(tmp_path, rows, {}),
        output_dir,
        ledger_path,
        work_dir,
    ).collect()
    assert (
        spark.conf.getAll == original_conf
        and update_ledger(make_documents(spark, rows), ledger_path) == 0
    )

    written_tokens, segments = defaultdict(list), []
    for sequence in spark.read.parquet(output_dir).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        for offset, length, _, doc_id, start in sequence.segments:
            written_tokens[doc_id, sequence.epoch, sequence.shard] += enumerate(
                ids[offset : offset + length], start
            )
            segments.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(ids[offset : offset + length]),
                    sequence.sequence_id,
                )
            )
    assert sorted(segments) == sorted(
        (*placement[:4], placement.sequence_id) for placement in placements
    )

    tokenizer, texts[-1] = (
        Tokenizer.from_file(get_tokenizer_path(TOKENIZER)),
        f"{prose(40)} password=[SECRET]",
    )
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    mixed = (
        spark.read.parquet(f"{work_dir}/source_mix")
        .select("doc_id", "epoch", "shard")
        .collect()
    )
    assert {key: sorted(ids) for key, ids in written_tokens.items()} == {
        row: [*enumerate(encoded[row[0]])] for row in mixed
    }
    assert len({row.shard for row in mixed}) > 20 and (40, 1) in {
        row[:2] for row in mixed
    }


def test_edge_case_rows_pass_through_with_extra_columns(spark, tmp_path):
    extra_columns = ("score", "accepted", "secrets", "size", "taken", "epoch")
    results = results_by_stage(
        spark,
        make_edge_case_documents(spark, *extra_columns),
        write_labeled_snapshot(tmp_path, [], {}),
    )
    assert [len(rows) for rows in results[:3]] == [11, 10, 10]
    assert {
        row[name]
        for rows in results[:4]
        for row in rows
        for name in CONFLICTING_COLUMNS + extra_columns
    } == {"mine"}
    assert sum(segment.start == 0 for segment in results[4]) == len(results[3])


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_labeled_snapshot(tmp_path, [], {})
    ).isEmpty()
