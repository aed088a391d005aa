import pyarrow as pa

from postwright.llm.batches import (
    SMALL_BATCH_CONF,
    coalesce_batches,
    set_small_batch_conf,
    small_batches,
)
from postwright.llm.packing import pack_pieces

ARROW_BYTES, READER_ROWS = SMALL_BATCH_CONF


def test_coalesces_in_order_up_to_size_limit_and_keeps_oversized_batch_separate():
    texts = [
        letter * kilobytes * 1000
        for letter, kilobytes in zip("abcdef", (400, 400, 400, 3000, 0, 1))
    ]
    batches = coalesce_batches((pa.record_batch({"text": [text]}) for text in texts), 1)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:2],
        texts[2:3],
        texts[3:4],
        texts[4:],
    ]


def test_coalesces_up_to_row_limit():
    batches = (pa.record_batch({"number": [1, 2]}) for _ in range(5))
    assert list(map(len, coalesce_batches(batches, 1, rows=4))) == [4, 4, 2]


def test_empty_input_yields_no_batches():
    assert not list(coalesce_batches(iter([]), 1))


def test_explicit_conf_takes_precedence_and_context_manager_restores_conf(
    spark, configure
):
    def get_conf_values() -> list:
        return [spark.conf.get(key, None) for key in SMALL_BATCH_CONF]

    configure(dict.fromkeys(SMALL_BATCH_CONF, "123"))
    spark.conf.unset(READER_ROWS)
    with small_batches(spark):
        assert get_conf_values() == ["123", SMALL_BATCH_CONF[READER_ROWS]]
    assert get_conf_values() == ["123", None]
    set_small_batch_conf(spark)
    assert get_conf_values() == ["123", SMALL_BATCH_CONF[READER_ROWS]]


def test_packing_is_independent_of_batch_size(spark, configure):
    length_expr = "1 + id * 37 % 900"
    pieces_df = spark.range(300).selectExpr(
        "id doc_id", "0L start", f"{length_expr} length", f"{length_expr} loss_tokens"
    )
    baseline = sorted(pack_pieces(pieces_df).collect())
    configure({ARROW_BYTES: "200"})
    assert sorted(pack_pieces(pieces_df).collect()) == baseline
