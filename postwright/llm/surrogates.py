"""Pseudonymization of personal data (PII) with keyed surrogates of the same type and format.

An identifier or name token is the same entity in every document, so surrogates are assigned corpus-wide: each entity
generates candidates from its keyed digest until one collides with neither a real entity in the corpus nor another
entity's surrogate.

Name detection is also corpus-wide. Capitalised words that often appear in lowercase are treated as common words, and a
name detected in one document is then searched for in all documents.

Intermediate tables store keyed digests and formats, never the original values.
"""

import hmac
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from postwright.llm.batches import releasing, small_batches
from postwright.llm.columns import content_hash, replace_spans, sanitized_text
from postwright.llm.identifiers import (
    ALL_CAPITALS,
    FIRST_CAPITAL,
    IDENTIFIER_HINT,
    draw_value,
    find_identifiers,
    lay_out,
)
from postwright.llm.joins import join_by_content_hash
from postwright.llm.names import (
    NAME_HINT,
    EVIDENCE_WORD_PATTERN,
    find_capitalised_words,
    draw_name,
    find_names,
    find_surrogate_collisions,
)
from postwright.operators.reduction import apply_bloom_filter
from postwright.operators.relational import skew_safe_join, union_by_name
from postwright.session import ObservedMetrics, write_scratch_table

_LOCATION_FIELDS = {"address": pa.binary(), "start": pa.int32(), "end": pa.int32()}
_DETECTION_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {
        "kind": pa.string(),
        "entity": pa.binary(),
        "shape": pa.string(),
        "layout": pa.string(),
    }
    | {
        "run": pa.int32(),
        "place": pa.int32(),
        "word": pa.string(),
        "announced": pa.bool_(),
    }
)
_WORD_SCHEMA = pa.schema(_LOCATION_FIELDS | {"word": pa.string()})
_CANDIDATE_SCHEMA = pa.schema(
    {
        "entity": pa.binary(),
        "attempt": pa.int32(),
        "value": pa.string(),
        "digest": pa.binary(),
    }
)
_SPANS_DDL = "array<struct<start int, end int, kind string, surrogate string>>"
_ROWS_PER_BATCH = 10_000

# A word counts as a common word if more than this fraction of its occurrences are lowercase.
_COMMON_WORD_RATIO = 1 / 3

# Without a context cue (`announced`), a word is a corpus-wide name only if at least this fraction of its capitalised
# occurrences are in name candidates. This excludes towns and brands that occasionally appear next to a name.
_NAME_RATIO = 0.05


def _hmac_digest(key: bytes, *parts: object) -> bytes:
    return hmac.digest(key, repr(parts).encode(), "sha256")[:16]


def _word_hash(key: bytes) -> Column:
    """Return a salted, case-insensitive hash of `word` that is cheap enough to compute for every word in the corpus."""
    return F.xxhash64(F.lit(_hmac_digest(key, "salt")), F.lower("word"))


def _detect_pii_in_text(
    text: str, key: bytes, may_contain_names: bool
) -> Iterator[dict]:
    """Yield identifiers with their spans, and candidate name tokens, each with its digest and format.

    Words near a name that could be mistaken for its surrogate are yielded with only a digest, so that they are never
    chosen as surrogates.
    """
    for match in find_identifiers(text):
        attributes = {
            "entity": _hmac_digest(key, match.kind, match.value),
            "shape": match.shape,
            "layout": match.layout,
        }
        yield {"start": match.start, "end": match.end, "kind": match.kind, **attributes}
    if name_parts := may_contain_names and list(find_names(text)):
        yield from (
            part._asdict() | {"entity": _hmac_digest(key, "name", part.word)}
            for part in name_parts
        )
        yield from (
            {"entity": _hmac_digest(key, "name", word)}
            for word in find_surrogate_collisions(text)
        )


def _flat_map_in_arrow(
    df: DataFrame,
    batch_to_rows: Callable[[pa.RecordBatch], Iterator],
    schema: pa.Schema,
) -> DataFrame:
    @releasing
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            (row for batch in batches for row in batch_to_rows(batch)), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _detect_pii(texts: DataFrame, key: bytes) -> DataFrame:
    """Return one row per detection in each distinct text, with the text's occurrence count in `copies`."""

    def detect_in_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        has_name_hint = pc.match_substring_regex(batch["text"], NAME_HINT)
        has_pii_hint = pc.or_(
            has_name_hint, pc.match_substring_regex(batch["text"], IDENTIFIER_HINT)
        )
        for text_hash, text, may_contain_names in zip(
            *batch.append_column("named", has_name_hint).filter(has_pii_hint).columns
        ):
            for detection in _detect_pii_in_text(
                text.as_py(), key, may_contain_names.as_py()
            ):
                yield detection | {"address": text_hash.as_py()}

    detections = _flat_map_in_arrow(
        texts, detect_in_batch, _DETECTION_SCHEMA
    ).withColumn("word", F.when(F.col("word").isNotNull(), _word_hash(key)))
    return detections.groupBy(*_DETECTION_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )


def _confirm_names(
    texts: DataFrame, name_parts: DataFrame, num_parts: int, key: bytes
) -> DataFrame:
    """Return the name parts confirmed by corpus statistics, with `is_ordinary` flagging common words.

    Leading common words are stripped from a candidate, which must retain at least two words, at most one of them
    common. That common word, as in Jessica Brown, counts as a name only in texts where it is part of one.
    """
    words = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(EVIDENCE_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    occurrences = words.select(
        _word_hash(key).alias("word"),
        (F.col("word") == F.lower("word")).alias("is_lower"),
    )
    case_counts = F.count_if("is_lower").alias("lower"), F.count_if(
        ~F.col("is_lower")
    ).alias("capitalised")
    word_stats = write_scratch_table(
        apply_bloom_filter(occurrences, name_parts, "word", num_parts)
        .groupBy("word")
        .agg(*case_counts)
    )

    is_common = (
        F.col("lower") > _COMMON_WORD_RATIO * (F.col("lower") + F.col("capitalised"))
    ).eqNullSafe(True)
    run_window = Window.partitionBy("address", "run")
    name_start = F.min(F.when(~is_common, F.col("place"))).over(run_window)
    num_following = F.max("place").over(run_window) - name_start
    num_uncommon = F.count_if(~is_common).over(run_window)
    is_name = F.col("announced") | (
        (F.col("place") >= name_start) & num_following.between(1, num_uncommon)
    )
    return (
        skew_safe_join(name_parts, word_stats, "word")
        .withColumns({"is_name": is_name, "is_ordinary": is_common})
        .where("is_name")
    )


def _find_name_mentions(
    texts: DataFrame, name_parts: DataFrame, num_parts: int, key: bytes
) -> DataFrame:
    """Return every capitalised word in the corpus that matches a confirmed name, with that name's digest and shapes."""
    confirmed = write_scratch_table(_confirm_names(texts, name_parts, num_parts, key))
    has_enough_evidence = F.bool_or("announced") | (
        F.sum("copies") >= _NAME_RATIO * F.max("capitalised")
    )
    names = confirmed.groupBy("word").agg(
        F.min("entity").alias("entity"),
        F.array_join(F.sort_array(F.collect_set("shape")), " ").alias("shape"),
        (has_enough_evidence & ~F.bool_or("is_ordinary")).alias("everywhere"),
    )

    def extract_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        for text_hash, text in zip(batch["address"].to_pylist(), batch["text"]):
            yield from (
                (text_hash, *word) for word in find_capitalised_words(text.as_py())
            )

    layout = F.when(F.col("word") == F.upper("word"), ALL_CAPITALS).otherwise(
        FIRST_CAPITAL
    )
    words = _flat_map_in_arrow(texts, extract_words, _WORD_SCHEMA).withColumns(
        {"word": _word_hash(key), "layout": layout, "kind": F.lit("name")}
    )
    matches = skew_safe_join(
        apply_bloom_filter(words, confirmed, "word", num_parts).distinct(),
        names,
        "word",
        "inner",
    )
    confirmed_in_text = confirmed.select(
        "address", "word", F.lit(True).alias("here")
    ).distinct()
    return (
        matches.join(confirmed_in_text, ["address", "word"], "left")
        .where("everywhere OR here")
        .drop("word")
    )


def _generate_candidates(entities: DataFrame, attempts: range, key: bytes) -> DataFrame:
    """Generate a candidate `value` per entity and attempt, with the `digest` it would have as a real identifier."""

    def generate_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            generate_value = (
                draw_name if row["kind"] == "name" else partial(draw_value, row["kind"])
            )
            for attempt in attempts:
                rng = Random(_hmac_digest(key, row["entity"], attempt))
                value = generate_value(row["shape"], attempt, rng)
                yield row | {
                    "attempt": attempt,
                    "value": value,
                    "digest": _hmac_digest(key, row["kind"], value),
                }

    return _flat_map_in_arrow(entities, generate_rows, _CANDIDATE_SCHEMA)


def _assign_unique_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique `value` to each `entity` with a non-null kind. On a collision, the earliest attempt wins.

    Nearly all entities are assigned in the first pass. The rest retry with four times as many candidates in the next.
    """
    real_digests = entities.select(F.col("entity").alias("digest"))
    pending = entities.dropna(subset="kind")
    assignments, attempts = [], range(2)
    while True:
        used_digests = union_by_name(
            real_digests, *(df.select("digest") for df in assignments)
        )
        available = _generate_candidates(pending, attempts, key).join(
            used_digests, "digest", "left_anti"
        )
        claims = available.groupBy("digest").agg(
            F.min(F.struct("attempt", "entity", "value", "digest")).alias("claim")
        )
        assignments.append(
            write_scratch_table(
                claims.groupBy("claim.entity")
                .agg(F.min("claim").alias("won"))
                .select("won.*")
            )
        )
        pending = write_scratch_table(
            pending.join(assignments[-1], "entity", "left_anti")
        )
        if pending.isEmpty():
            return union_by_name(*assignments).select("entity", "value")
        attempts = range(attempts.stop, attempts.stop + 4 * len(attempts))


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` with surrogates, and add `replaced`: original-text spans (start, end, kind, surrogate).

    All variants of an identifier or name map to one surrogate, formatted to match each occurrence, and distinct
    entities never share one. A surrogate gets longer only when its format has no unused values left. Names keep their
    script, and their gender unless the corpus uses them for both. The result is deterministic for a given key and
    corpus. Anyone with the key can test guesses of the original values, so keep it secret.

    Null texts, empty texts and texts without PII are unchanged and have no spans. Duplicate rows get identical
    results, and a long text is scanned in full by a single task. Empty input returns an empty result.
    """

    @F.arrow_udf("string")
    def format_surrogates(values: pa.Array, layouts: pa.Array) -> pa.Array:
        return pa.array(
            map(lay_out, values.to_pylist(), layouts.to_pylist()), pa.string()
        )

    if not key:
        raise ValueError("Surrogates need a secret key")
    texts = documents.select(
        content_hash(sanitized_text()).alias("address"), sanitized_text().alias("text")
    )
    with small_batches(documents.sparkSession):
        detections = write_scratch_table(
            _detect_pii(texts, key), metrics := ObservedMetrics(parts=F.count("word"))
        )
        mentions = detections.dropna(subset="kind")
        if metrics["parts"]:
            name_parts = detections.dropna(subset="word")
            mentions = union_by_name(
                mentions,
                write_scratch_table(
                    _find_name_mentions(texts, name_parts, metrics["parts"], key)
                ),
            )

    entities = union_by_name(
        mentions.select("entity", "kind", "shape"), detections.select("entity")
    ).distinct()
    with_surrogates = skew_safe_join(
        mentions,
        _assign_unique_surrogates(write_scratch_table(entities), key),
        "entity",
    )
    # Drop overlapping spans: a name token may be inside an identifier, whose surrogate already covers it.
    span_window = Window.partitionBy("address").orderBy("start", F.desc("end"), "kind")
    max_prev_end = F.zeroifnull(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    non_overlapping = with_surrogates.withColumn(
        "is_apart", F.col("start") >= max_prev_end
    ).where("is_apart")
    spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    ).alias("replaced")
    spans_by_text = write_scratch_table(
        non_overlapping.withColumn("surrogate", format_surrogates("value", "layout"))
        .groupBy("address")
        .agg(spans)
    )
    return (
        join_by_content_hash(documents, spans_by_text)
        .withColumn("replaced", F.coalesce("replaced", F.array().cast(_SPANS_DDL)))
        .withColumn(
            "text",
            replace_spans(
                F.col("text"), F.col("replaced"), lambda span: span["surrogate"]
            ),
        )
    )
